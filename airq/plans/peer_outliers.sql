-- Readings at least ten times their city's same-day median, with three or more stations (DuckDB).
WITH r AS (
  SELECT m.location_id, l.location_name, l.city, m.parameter, m.date, m.value
  FROM measurements m JOIN locations l ON m.location_id = l.location_id
  WHERE m.parameter IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3') AND m.value IS NOT NULL
), g AS (
  SELECT city, parameter, date, median(CAST(value AS DOUBLE)) AS city_median, COUNT(DISTINCT location_id) AS stations
  FROM r GROUP BY city, parameter, date
)
SELECT r.location_id, r.location_name, r.city, r.parameter, r.date, r.value, g.city_median,
       CAST(r.value AS DOUBLE) / g.city_median AS ratio
FROM r JOIN g ON r.city = g.city AND r.parameter = g.parameter AND r.date = g.date
WHERE g.stations >= 3 AND g.city_median > 0 AND CAST(r.value AS DOUBLE) >= 10 * g.city_median
