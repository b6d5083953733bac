-- uses: city_daily_aqi
-- Days per severity tier for each series and their share of the series' days (DuckDB).
WITH t AS (SELECT city, parameter, aqi_category, COUNT(*) AS days FROM city_daily_aqi GROUP BY ALL),
w AS (SELECT *, SUM(days) OVER (PARTITION BY city, parameter) AS total FROM t)
SELECT city, parameter, aqi_category, CAST(days AS BIGINT) AS days,
       CAST(CAST((2 * days * 1000 + total) // (2 * total) AS DOUBLE) / 10 AS DECIMAL(5,1)) AS pct_of_days
FROM w
