-- Mean plausible reading and reporting stations per city, pollutant and day (DuckDB dialect).
-- Means are rounded half away from zero with whole-number arithmetic on thousandths.
WITH kept AS (
  SELECT location_id, parameter, date, value
  FROM measurements
  WHERE value IS NOT NULL AND (
    (parameter = 'pm25' AND value <= 1000) OR (parameter = 'pm10' AND value <= 1000) OR
    (parameter = 'no2' AND value <= 1000) OR (parameter = 'so2' AND value <= 2000) OR
    (parameter = 'co' AND value <= 30000) OR (parameter = 'o3' AND value <= 500))
), sums AS (
  SELECT l.city, k.parameter, k.date,
         SUM(CAST(k.value * 1000 AS BIGINT)) AS n, COUNT(*) * 10 AS d,
         COUNT(DISTINCT k.location_id) AS stations_reporting
  FROM kept k JOIN locations l ON k.location_id = l.location_id
  GROUP BY l.city, k.parameter, k.date
)
SELECT city, parameter, date,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) AS avg_value,
       CAST(stations_reporting AS BIGINT) AS stations_reporting
FROM sums
