-- Stations per city, stations with a non-NULL reading, and their readings (DuckDB).
WITH a AS (SELECT location_id, COUNT(*) AS rows_, COUNT(value) AS valued FROM measurements GROUP BY location_id)
SELECT l.city, CAST(COUNT(*) AS BIGINT) AS stations,
       CAST(COUNT(*) FILTER (WHERE a.valued > 0) AS BIGINT) AS reporting_stations,
       CAST(COALESCE(SUM(a.rows_), 0) AS BIGINT) AS readings
FROM locations l LEFT JOIN a ON l.location_id = a.location_id
GROUP BY l.city
