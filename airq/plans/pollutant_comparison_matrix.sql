-- uses: city_daily_aqi
-- Mean WHO multiple of the six pollutants side by side per city (DuckDB).
WITH s AS (
  SELECT city, parameter, SUM(CAST(times_who_limit * 100 AS BIGINT)) AS n, COUNT(times_who_limit) AS d
  FROM city_daily_aqi GROUP BY city, parameter
), m AS (
  SELECT city, parameter,
         CASE WHEN d = 0 THEN NULL
              ELSE CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) END AS v
  FROM s
)
SELECT city,
       MAX(v) FILTER (WHERE parameter = 'pm25') AS pm25, MAX(v) FILTER (WHERE parameter = 'pm10') AS pm10,
       MAX(v) FILTER (WHERE parameter = 'no2') AS no2, MAX(v) FILTER (WHERE parameter = 'so2') AS so2,
       MAX(v) FILTER (WHERE parameter = 'co') AS co, MAX(v) FILTER (WHERE parameter = 'o3') AS o3
FROM (SELECT DISTINCT city FROM city_daily_aqi) c LEFT JOIN m USING (city)
GROUP BY city
