-- uses: constraint_violations
-- Existing stations unchanged plus new stations from clean readings lines, first line wins (DuckDB).
SELECT location_id, location_name, city FROM locations
UNION ALL
SELECT r.location_id, arg_min(r.location_name, r.line_no), arg_min(r.city, r.line_no)
FROM raw_readings r
WHERE r.line_no NOT IN (SELECT line_no FROM constraint_violations)
  AND r.location_id NOT IN (SELECT location_id FROM locations)
GROUP BY r.location_id
