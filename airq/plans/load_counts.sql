-- Row and column counts of the readings file and the loaded tables (DuckDB).
SELECT 'raw_readings' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, 8 AS column_count FROM raw_readings
UNION ALL SELECT 'locations', COUNT(*), 3 FROM locations
UNION ALL SELECT 'measurements', COUNT(*), 5 FROM measurements
UNION ALL SELECT 'pollutant_thresholds', COUNT(*), 4 FROM pollutant_thresholds
