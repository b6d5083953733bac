-- uses: city_daily_aqi
-- Mean daily average per city, pollutant and weekday name (DuckDB).
WITH s AS (
  SELECT city, parameter, dayname(date) AS day_of_week,
         CASE WHEN dayname(date) IN ('Saturday', 'Sunday') THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         SUM(CAST(avg_value * 100 AS BIGINT)) AS n, COUNT(*) AS d
  FROM city_daily_aqi GROUP BY ALL
)
SELECT city, parameter, day_of_week, day_type,
       CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) AS avg_value
FROM s
