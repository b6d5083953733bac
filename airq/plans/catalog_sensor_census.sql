-- uses: catalog_current
-- Stations, sensors and units per catalogue parameter name (DuckDB).
WITH s AS (SELECT station_id, unnest(sensors) AS s FROM catalog_current)
SELECT s.parameter.name AS parameter, CAST(COUNT(DISTINCT station_id) AS BIGINT) AS stations,
       CAST(COUNT(*) AS BIGINT) AS sensors,
       COALESCE(list_sort(list(DISTINCT s.parameter.units) FILTER (WHERE s.parameter.units IS NOT NULL)), []) AS units
FROM s WHERE s.parameter.name IS NOT NULL GROUP BY s.parameter.name
