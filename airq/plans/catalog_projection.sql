-- uses: catalog_current, extract_city
-- City, last update text and pollutant names per current station (DuckDB).
SELECT e.city, c.station_id, COALESCE(c.datetime_last.utc, 'N/A') AS last_updated,
       COALESCE(list_transform(c.sensors, lambda s: s.parameter.name), []) AS sensors
FROM catalog_current c JOIN extract_city e ON c.station_id = e.station_id
