-- Stations that already have lines in the readings file (DuckDB).
SELECT DISTINCT location_id FROM raw_readings WHERE location_id IS NOT NULL
