-- uses: city_daily_aqi
-- Weekday and weekend means per series and weekend minus weekday (DuckDB).
WITH s AS (
  SELECT city, parameter,
         SUM(CAST(avg_value * 100 AS BIGINT)) FILTER (WHERE dayname(date) NOT IN ('Saturday', 'Sunday')) AS wn,
         COUNT(*) FILTER (WHERE dayname(date) NOT IN ('Saturday', 'Sunday')) AS wd,
         SUM(CAST(avg_value * 100 AS BIGINT)) FILTER (WHERE dayname(date) IN ('Saturday', 'Sunday')) AS en,
         COUNT(*) FILTER (WHERE dayname(date) IN ('Saturday', 'Sunday')) AS ed
  FROM city_daily_aqi GROUP BY city, parameter
), r AS (
  SELECT city, parameter,
         CASE WHEN wd = 0 THEN NULL
              ELSE CAST(CAST(sign(wn) * ((2 * abs(wn) + wd) // (2 * wd)) AS DOUBLE) / 100 AS DECIMAL(12,2)) END AS weekday_avg,
         CASE WHEN ed = 0 THEN NULL
              ELSE CAST(CAST(sign(en) * ((2 * abs(en) + ed) // (2 * ed)) AS DOUBLE) / 100 AS DECIMAL(12,2)) END AS weekend_avg
  FROM s
)
SELECT city, parameter, weekday_avg, weekend_avg, CAST(weekend_avg - weekday_avg AS DECIMAL(13,2)) AS gap FROM r
