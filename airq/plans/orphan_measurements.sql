-- Readings whose station is missing from the station dimension (DuckDB).
SELECT m.* FROM measurements m WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = m.location_id)
