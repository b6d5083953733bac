-- uses: target_stations
-- Target stations with no line in the readings file yet (DuckDB).
SELECT station_id, name, city FROM target_stations
WHERE station_id NOT IN (SELECT location_id FROM raw_readings WHERE location_id IS NOT NULL)
