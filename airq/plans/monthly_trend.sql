-- uses: city_daily_aqi
-- Monthly mean, worst day, breach days and observed days per city and pollutant (DuckDB).
WITH s AS (
  SELECT city, parameter, strftime(date, '%Y-%m') AS month,
         SUM(CAST(avg_value * 100 AS BIGINT)) AS n, COUNT(*) AS d,
         MAX(avg_value) AS monthly_worst, SUM(breaches_who_limit) AS b
  FROM city_daily_aqi GROUP BY ALL
)
SELECT city, parameter, month,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) AS monthly_avg,
       monthly_worst, CAST(b AS BIGINT) AS days_breached_who, CAST(d AS BIGINT) AS days_in_month
FROM s
