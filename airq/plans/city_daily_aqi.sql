-- City-day averages with WHO and CPCB limits, WHO multiple, severity tier and breach flag (DuckDB).
WITH kept AS (
  SELECT location_id, parameter, date, value
  FROM measurements
  WHERE value IS NOT NULL AND (
    (parameter = 'pm25' AND value <= 1000) OR (parameter = 'pm10' AND value <= 1000) OR
    (parameter = 'no2' AND value <= 1000) OR (parameter = 'so2' AND value <= 2000) OR
    (parameter = 'co' AND value <= 30000) OR (parameter = 'o3' AND value <= 500))
), sums AS (
  SELECT l.city, k.parameter, k.date,
         SUM(CAST(k.value * 1000 AS BIGINT)) AS n, COUNT(*) * 10 AS d,
         COUNT(DISTINCT k.location_id) AS stations_reporting
  FROM kept k JOIN locations l ON k.location_id = l.location_id
  GROUP BY l.city, k.parameter, k.date
), daily AS (
  SELECT city, parameter, date,
         CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DOUBLE) / 100 AS DECIMAL(12,2)) AS avg_value,
         CAST(stations_reporting AS BIGINT) AS stations_reporting
  FROM sums
), ratio AS (
  SELECT d.*, t.who_limit, t.cpcb_limit,
         CAST(d.avg_value * 100 AS BIGINT) * 1000 AS rn, CAST(t.who_limit * 1000 AS BIGINT) AS rd
  FROM daily d JOIN pollutant_thresholds t ON d.parameter = t.parameter
)
SELECT city, parameter, date, avg_value, stations_reporting, who_limit, cpcb_limit,
       CASE WHEN rd IS NULL OR rd = 0 THEN NULL
            ELSE CAST(CAST(sign(rn) * sign(rd) * ((2 * abs(rn) + abs(rd)) // (2 * abs(rd))) AS DOUBLE) / 100 AS DECIMAL(12,2))
       END AS times_who_limit,
       CASE WHEN avg_value <= cpcb_limit * 0.5 THEN 'Good'
            WHEN avg_value <= cpcb_limit * 1 THEN 'Satisfactory'
            WHEN avg_value <= cpcb_limit * 1.5 THEN 'Moderate'
            WHEN avg_value <= cpcb_limit * 2 THEN 'Poor'
            WHEN avg_value <= cpcb_limit * 3 THEN 'Very Poor'
            ELSE 'Severe' END AS aqi_category,
       CASE WHEN avg_value > who_limit THEN 1 ELSE 0 END AS breaches_who_limit
FROM ratio
