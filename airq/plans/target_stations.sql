-- uses: catalog_current, extract_city
-- Current stations of the six target city names in India, New Delhi folded into Delhi (DuckDB).
SELECT c.station_id, c.name, c.list_position, CASE WHEN e.city = 'New Delhi' THEN 'Delhi' ELSE e.city END AS city
FROM catalog_current c JOIN extract_city e ON c.station_id = e.station_id
WHERE c.country_code = 'IN' AND e.city IN ('Delhi', 'New Delhi', 'Mumbai', 'Hyderabad', 'Bengaluru', 'Pune')
