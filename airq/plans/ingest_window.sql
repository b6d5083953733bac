-- uses: sensor_days, catalog_current
-- Sensor days of Indian stations from 2026-06-30 minus 180 days to 2026-06-30 (DuckDB).
SELECT s.* FROM sensor_days s
WHERE s.local_date BETWEEN DATE '2026-06-30' - INTERVAL 180 DAY AND DATE '2026-06-30'
  AND s.location_id IN (SELECT station_id FROM catalog_current WHERE country_code = 'IN')
