-- uses: city_daily_aqi
-- Per city and pollutant: exact mean of the rounded daily averages, worst day, breach days (DuckDB).
WITH s AS (
  SELECT city, parameter, SUM(CAST(avg_value * 100 AS BIGINT)) AS n, COUNT(*) AS d,
         MAX(avg_value) AS worst_day_value, SUM(breaches_who_limit) AS b
  FROM city_daily_aqi GROUP BY city, parameter
)
SELECT city, parameter,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) AS mean_value,
       worst_day_value, CAST(b AS BIGINT) AS days_breached_who, CAST(d AS BIGINT) AS total_days,
       CAST(CAST((2 * b * 1000 + d) // (2 * d) AS DOUBLE) / 10 AS DECIMAL(5,1)) AS pct_days_breached
FROM s
