-- uses: city_daily_aqi
-- Share of each city's days with at least one pollutant above its WHO limit (DuckDB).
WITH days AS (SELECT city, date, MAX(breaches_who_limit) AS hit FROM city_daily_aqi GROUP BY city, date),
s AS (SELECT city, COUNT(*) AS d, SUM(hit) AS b FROM days GROUP BY city)
SELECT city, CAST(d AS BIGINT) AS city_days, CAST(b AS BIGINT) AS breach_days,
       CAST(CAST((2 * b * 1000 + d) // (2 * d) AS DOUBLE) / 10 AS DECIMAL(5,1)) AS pct_city_days_breached
FROM s
