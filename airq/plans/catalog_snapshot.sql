-- uses: catalog_current, extract_city, catalog_city_profile
-- The 15 cities with most current stations, first listed city first on ties (DuckDB).
WITH f AS (SELECT e.city, MIN(c.list_position) AS first_position
           FROM catalog_current c JOIN extract_city e ON c.station_id = e.station_id GROUP BY e.city)
SELECT p.city, p.stations, p.parameters,
       CAST(row_number() OVER (ORDER BY p.stations DESC, f.first_position) AS INTEGER) AS position
FROM catalog_city_profile p JOIN f ON p.city = f.city
ORDER BY p.stations DESC, f.first_position LIMIT 15
