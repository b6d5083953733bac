-- Days with a non-NULL reading against the days between first and last, per station and pollutant (DuckDB).
WITH d AS (
  SELECT location_id, parameter, COUNT(DISTINCT date) AS n, MIN(date) AS f, MAX(date) AS l
  FROM measurements
  WHERE parameter IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3') AND value IS NOT NULL
  GROUP BY location_id, parameter
)
SELECT location_id, parameter, f AS first_date, l AS last_date, CAST(l - f + 1 AS BIGINT) AS span_days,
       CAST(n AS BIGINT) AS days_reported,
       CAST(CAST((2 * n * 1000 + (l - f + 1)) // (2 * (l - f + 1)) AS DOUBLE) / 10 AS DECIMAL(5,1)) AS uptime_pct
FROM d
