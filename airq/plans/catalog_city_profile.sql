-- uses: catalog_current, extract_city
-- Stations and sorted distinct pollutant names per extracted city (DuckDB).
WITH c AS (SELECT e.city, cc.sensors FROM catalog_current cc JOIN extract_city e ON cc.station_id = e.station_id),
n AS (SELECT city, COUNT(*) AS stations FROM c GROUP BY city),
p AS (SELECT city, list_sort(list(DISTINCT s.parameter.name) FILTER (WHERE s.parameter.name IS NOT NULL)) AS parameters
      FROM (SELECT city, unnest(sensors) AS s FROM c) GROUP BY city)
SELECT n.city, CAST(n.stations AS BIGINT) AS stations, COALESCE(p.parameters, []) AS parameters
FROM n LEFT JOIN p ON n.city = p.city
