-- uses: daily_readings_ingest
-- A stream over every landed response ends with exactly the batch ingest's readings (DuckDB).
SELECT * FROM daily_readings_ingest
