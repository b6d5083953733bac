-- uses: constraint_violations
-- Rows the star load writes: stations and readings from clean lines, and quarantined lines (DuckDB).
WITH clean AS (SELECT * FROM raw_readings WHERE line_no NOT IN (SELECT line_no FROM constraint_violations))
SELECT 'locations' AS table_name, CAST(COUNT(DISTINCT location_id) AS BIGINT) AS rows FROM clean
UNION ALL SELECT 'measurements', COUNT(*) FROM clean
UNION ALL SELECT 'quarantined', COUNT(DISTINCT line_no) FROM constraint_violations
