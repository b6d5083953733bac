-- uses: sensor_days, sensor_inventory, target_stations
-- Daily readings of listed core-pollutant sensors at target-city stations (DuckDB).
SELECT d.location_id, t.name AS location_name, t.city, d.parameter, d.local_date AS date, d.value, d.unit
FROM sensor_days d JOIN target_stations t ON d.location_id = t.station_id
WHERE d.parameter IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3')
  AND EXISTS (SELECT 1 FROM sensor_inventory i WHERE i.location_id = d.location_id AND i.sensor_id = d.sensor_id)
