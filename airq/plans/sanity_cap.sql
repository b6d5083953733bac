-- Readings of the six pollutants with a non-NULL value at or below the pollutant's cap (DuckDB).
SELECT location_id, parameter, date, value, unit
FROM measurements
WHERE value IS NOT NULL AND (
  (parameter = 'pm25' AND value <= 1000) OR (parameter = 'pm10' AND value <= 1000) OR
  (parameter = 'no2' AND value <= 1000) OR (parameter = 'so2' AND value <= 2000) OR
  (parameter = 'co' AND value <= 30000) OR (parameter = 'o3' AND value <= 500))
