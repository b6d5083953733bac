-- The first five lines of the readings file in file order (DuckDB).
SELECT *, CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position
FROM raw_readings ORDER BY line_no LIMIT 5
