-- Station dimension from the readings file: first name and city per station (DuckDB).
SELECT location_id, arg_min(location_name, line_no) AS location_name, arg_min(city, line_no) AS city
FROM raw_readings WHERE location_id IS NOT NULL GROUP BY location_id
