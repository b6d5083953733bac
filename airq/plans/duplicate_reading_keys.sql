-- Station, pollutant and day keys with several readings, exact repeats and distinct values (DuckDB).
SELECT location_id, parameter, date, CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT(*) - COUNT(DISTINCT (value, unit)) AS BIGINT) AS exact_repeats,
       CAST(COUNT(DISTINCT value) AS BIGINT) AS distinct_values
FROM measurements GROUP BY location_id, parameter, date HAVING COUNT(*) > 1
