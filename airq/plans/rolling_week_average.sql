-- uses: city_daily_aqi
-- Trailing 7-calendar-day mean of each series' daily averages (DuckDB).
WITH w AS (
  SELECT city, parameter, date, avg_value,
         SUM(CAST(avg_value * 100 AS BIGINT)) OVER r AS n, COUNT(avg_value) OVER r AS d
  FROM city_daily_aqi
  WINDOW r AS (PARTITION BY city, parameter ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT city, parameter, date, avg_value,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) AS rolling_avg,
       CAST(d AS BIGINT) AS days_in_window
FROM w
