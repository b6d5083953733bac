-- City spellings in the station dimension that differ only in case or surrounding white space (DuckDB).
WITH f AS (SELECT city, lower(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS folded_city FROM locations)
SELECT folded_city, list_sort(list(DISTINCT city)) AS spellings, CAST(COUNT(*) AS BIGINT) AS stations
FROM f GROUP BY folded_city HAVING COUNT(DISTINCT city) > 1
