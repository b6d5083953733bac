-- Stations whose readings lines carry more than one name or city (DuckDB).
WITH s AS (
  SELECT location_id, list_sort(list(DISTINCT location_name)) AS names, list_sort(list(DISTINCT city)) AS cities,
         arg_min(location_name, line_no) AS first_name, arg_min(city, line_no) AS first_city,
         arg_max(location_name, line_no) AS last_name, arg_max(city, line_no) AS last_city
  FROM raw_readings WHERE location_id IS NOT NULL GROUP BY location_id
)
SELECT * FROM s WHERE len(names) > 1 OR len(cities) > 1
