-- uses: city_daily_aqi
-- WHO multiple and breach share at four drill levels (DuckDB).
WITH base AS (SELECT *, strftime(date, '%Y-%m') AS month FROM city_daily_aqi),
s AS (
  SELECT 3 - (CASE WHEN grouping(city) = 1 THEN 1 ELSE 0 END + CASE WHEN grouping(parameter) = 1 THEN 1 ELSE 0 END
              + CASE WHEN grouping(month) = 1 THEN 1 ELSE 0 END) AS level,
         city, parameter, month, COUNT(*) AS days,
         SUM(CAST(times_who_limit * 100 AS BIGINT)) AS n, COUNT(times_who_limit) AS d, SUM(breaches_who_limit) AS b
  FROM base GROUP BY ROLLUP (city, parameter, month)
)
SELECT CAST(level AS INTEGER) AS level, city, parameter, month, CAST(days AS BIGINT) AS days,
       CASE WHEN d = 0 THEN NULL
            ELSE CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) END AS avg_times_who_limit,
       CAST(CAST((2 * b * 1000 + days) // (2 * days) AS DOUBLE) / 10 AS DECIMAL(5,1)) AS pct_breached
FROM s
