-- Per station and pollutant with NULL or above-cap readings: counts, worst value, above-cap dates (DuckDB).
WITH c AS (
  SELECT *, CASE parameter WHEN 'pm25' THEN 1000 WHEN 'pm10' THEN 1000 WHEN 'no2' THEN 1000
                           WHEN 'so2' THEN 2000 WHEN 'co' THEN 30000 WHEN 'o3' THEN 500 END AS cap
  FROM measurements WHERE parameter IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3')
), s AS (
  SELECT location_id, parameter, COUNT(*) AS readings, COUNT(*) FILTER (WHERE value IS NULL) AS null_values,
         COUNT(*) FILTER (WHERE value > cap) AS above_cap, MAX(value) AS worst_value,
         MIN(date) FILTER (WHERE value > cap) AS first_above, MAX(date) FILTER (WHERE value > cap) AS last_above
  FROM c GROUP BY location_id, parameter
)
SELECT location_id, parameter, CAST(readings AS BIGINT) AS readings, CAST(null_values AS BIGINT) AS null_values,
       CAST(above_cap AS BIGINT) AS above_cap, worst_value, first_above, last_above
FROM s WHERE null_values > 0 OR above_cap > 0
