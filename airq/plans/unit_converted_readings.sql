-- Pollutant readings in their limits' unit; ppb and ppm gases converted at 25 °C, 1 atm (DuckDB).
WITH r AS (
  SELECT m.*, t.unit AS limit_unit,
         CASE m.parameter WHEN 'co' THEN 280100 WHEN 'no2' THEN 460055 WHEN 'so2' THEN 640660
                          WHEN 'o3' THEN 479980 END AS mass,
         CASE m.unit WHEN 'ppb' THEN 1 WHEN 'ppm' THEN 1000 END AS k
  FROM measurements m LEFT JOIN pollutant_thresholds t ON m.parameter = t.parameter
  WHERE m.parameter IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3')
), n AS (
  SELECT *, CAST(CAST(value * 1000 AS BIGINT) AS HUGEINT) * mass * k * 100 AS num FROM r
)
SELECT location_id, parameter, date, value, unit,
       CASE WHEN unit = limit_unit THEN CAST(value AS DECIMAL(15,3))
            WHEN num IS NOT NULL
              THEN CAST(CAST(sign(num) * ((2 * abs(num) + 24450000) // (2 * 24450000)) AS DOUBLE) / 1000 AS DECIMAL(15,3))
       END AS value_converted,
       limit_unit AS converted_unit,
       CASE WHEN unit = limit_unit THEN 'none' WHEN mass IS NOT NULL AND k IS NOT NULL THEN unit ELSE 'unknown' END AS conversion
FROM n
