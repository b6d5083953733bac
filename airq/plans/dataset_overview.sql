-- Headline size of the loaded data (DuckDB).
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM locations) AS stations,
       (SELECT CAST(COUNT(DISTINCT city) AS BIGINT) FROM locations) AS cities,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM measurements) AS readings,
       (SELECT CAST(COUNT(DISTINCT parameter) AS BIGINT) FROM measurements
         WHERE parameter IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3')) AS pollutants,
       (SELECT MIN(date) FROM measurements) AS first_date,
       (SELECT MAX(date) FROM measurements) AS last_date,
       (SELECT CAST(COUNT(DISTINCT m.location_id) AS BIGINT) FROM measurements m
         WHERE m.location_id IN (SELECT location_id FROM locations)) AS stations_with_readings
