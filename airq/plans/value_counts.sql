-- Lines per city and per parameter in the readings file, NULL as its own value (DuckDB).
SELECT 'city' AS column_name, city AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM raw_readings GROUP BY city
UNION ALL
SELECT 'parameter', parameter, COUNT(*) FROM raw_readings GROUP BY parameter
