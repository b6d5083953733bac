-- uses: city_daily_aqi
-- One row per city: mean WHO multiple, share of pollutant-days in breach, pollutants (DuckDB).
WITH s AS (
  SELECT city, SUM(CAST(times_who_limit * 100 AS BIGINT)) AS n, COUNT(times_who_limit) AS d,
         SUM(breaches_who_limit) AS b, COUNT(*) AS rows_, COUNT(DISTINCT parameter) AS p
  FROM city_daily_aqi GROUP BY city
)
SELECT city,
       CASE WHEN d = 0 THEN NULL
            ELSE CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) END
         AS avg_times_who_limit,
       CAST(CAST((2 * b * 1000 + rows_) // (2 * rows_) AS DOUBLE) / 10 AS DECIMAL(5,1)) AS pct_days_any_breach,
       CAST(p AS BIGINT) AS pollutants_tracked
FROM s
