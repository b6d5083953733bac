-- One row per readings line and table constraint it breaks (DuckDB).
WITH r AS (SELECT *, TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(10,3)) AS fixed FROM raw_readings)
SELECT 'location_id_null' AS rule, line_no, location_id FROM r WHERE location_id IS NULL
UNION ALL SELECT 'parameter_null', line_no, location_id FROM r WHERE parameter IS NULL
UNION ALL SELECT 'date_null', line_no, location_id FROM r WHERE date IS NULL
UNION ALL SELECT 'name_null', line_no, location_id FROM r WHERE location_name IS NULL
UNION ALL SELECT 'name_too_long', line_no, location_id FROM r WHERE length(location_name) > 255
UNION ALL SELECT 'city_null', line_no, location_id FROM r WHERE city IS NULL
UNION ALL SELECT 'city_too_long', line_no, location_id FROM r WHERE length(city) > 100
UNION ALL SELECT 'parameter_too_long', line_no, location_id FROM r WHERE length(parameter) > 20
UNION ALL SELECT 'unit_too_long', line_no, location_id FROM r WHERE length(unit) > 20
UNION ALL SELECT 'value_out_of_range', line_no, location_id FROM r WHERE value IS NOT NULL AND fixed IS NULL
