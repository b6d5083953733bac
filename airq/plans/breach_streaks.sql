-- uses: city_daily_aqi
-- Longest run of consecutive breach days per series, earliest on ties (DuckDB).
WITH b AS (
  SELECT city, parameter, date,
         date - CAST(row_number() OVER (PARTITION BY city, parameter ORDER BY date) AS INTEGER) AS anchor
  FROM city_daily_aqi WHERE breaches_who_limit = 1
), runs AS (
  SELECT city, parameter, MIN(date) AS s, MAX(date) AS e, COUNT(*) AS n FROM b GROUP BY city, parameter, anchor
), best AS (
  SELECT *, row_number() OVER (PARTITION BY city, parameter ORDER BY n DESC, s) AS rn,
         SUM(n) OVER (PARTITION BY city, parameter) AS total FROM runs
)
SELECT a.city, a.parameter, CAST(COALESCE(best.n, 0) AS INTEGER) AS longest_streak,
       best.s AS streak_start, best.e AS streak_end, CAST(COALESCE(best.total, 0) AS BIGINT) AS breach_days
FROM (SELECT DISTINCT city, parameter FROM city_daily_aqi) a
LEFT JOIN best ON best.city = a.city AND best.parameter = a.parameter AND best.rn = 1
