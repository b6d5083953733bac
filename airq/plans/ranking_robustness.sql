-- uses: ranked_cities, sanity_cap
-- Each station with its city's severity and position, and both computed anew without it (DuckDB).
WITH kept AS (
  SELECT l.location_id, l.city, s.parameter, s.date, CAST(s.value * 1000 AS BIGINT) AS milli,
         CAST(t.who_limit * 1000 AS BIGINT) AS who
  FROM sanity_cap s JOIN locations l ON s.location_id = l.location_id
  JOIN pollutant_thresholds t ON s.parameter = t.parameter
), stations AS (
  SELECT DISTINCT l.location_id, l.location_name, l.city FROM locations l JOIN kept k ON l.location_id = k.location_id
), sums AS (
  SELECT s.location_id, k.parameter, k.date, k.who, SUM(k.milli) AS n, COUNT(*) * 10 AS d
  FROM stations s JOIN kept k ON s.city IS NOT DISTINCT FROM k.city AND s.location_id <> k.location_id
  GROUP BY ALL
), days AS (
  SELECT location_id, who, sign(n) * ((2 * abs(n) + d) // (2 * d)) * 1000 AS n FROM sums
), times AS (
  SELECT location_id, CASE WHEN who <> 0 THEN sign(n) * ((2 * abs(n) + who) // (2 * who)) END AS times FROM days
), means AS (
  SELECT location_id, SUM(times) AS n, COUNT(times) AS d FROM times GROUP BY location_id
), without AS (
  SELECT location_id, CASE WHEN d > 0 THEN
    CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) END AS avg_without
  FROM means
), placed AS (
  SELECT w.location_id, w.avg_without, 1 + COUNT(r.position) AS position_without
  FROM without w JOIN stations s ON w.location_id = s.location_id
  LEFT JOIN ranked_cities r ON r.city IS DISTINCT FROM s.city AND (
    r.avg_times_who_limit > w.avg_without OR (w.avg_without IS NULL AND r.avg_times_who_limit IS NOT NULL)
    OR (r.avg_times_who_limit IS NOT DISTINCT FROM w.avg_without AND r.city < s.city))
  GROUP BY w.location_id, w.avg_without
)
SELECT s.location_id, s.location_name, s.city, r.avg_times_who_limit, r.position,
       p.avg_without, CAST(p.position_without AS INTEGER) AS position_without
FROM stations s JOIN ranked_cities r ON r.city IS NOT DISTINCT FROM s.city
LEFT JOIN placed p ON p.location_id = s.location_id
