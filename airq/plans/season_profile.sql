-- uses: city_daily_aqi
-- Mean daily average, days and breach share per city, pollutant and season (DuckDB).
WITH s AS (
  SELECT city, parameter,
         CASE WHEN month(date) IN (1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Pre-monsoon'
              WHEN month(date) IN (6, 7, 8, 9) THEN 'Monsoon' ELSE 'Post-monsoon' END AS season,
         SUM(CAST(avg_value * 100 AS BIGINT)) AS n, COUNT(*) AS d, SUM(breaches_who_limit) AS b
  FROM city_daily_aqi GROUP BY ALL
)
SELECT city, parameter, season, CAST(d AS BIGINT) AS days,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) AS mean_value,
       CAST(b AS BIGINT) AS days_breached_who,
       CAST(CAST((2 * b * 1000 + d) // (2 * d) AS DOUBLE) / 10 AS DECIMAL(5,1)) AS pct_days_breached
FROM s
