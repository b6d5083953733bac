-- uses: sensor_days, sensor_inventory, search_stations
-- Every listed sensor's daily values for the first three stations matching 'delhi' (DuckDB).
WITH first3 AS (SELECT station_id, name FROM search_stations ORDER BY list_position LIMIT 3)
SELECT d.location_id, f.name AS location_name, d.parameter, d.local_date AS date, d.value, d.unit
FROM sensor_days d JOIN first3 f ON d.location_id = f.station_id
WHERE EXISTS (SELECT 1 FROM sensor_inventory i WHERE i.location_id = d.location_id AND i.sensor_id = d.sensor_id)
