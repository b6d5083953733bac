-- Readings lines as fact rows; values via their shortest decimal text, rounded half away from zero (DuckDB).
SELECT line_no, location_id, parameter, date,
       TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(10,3)) AS value, unit
FROM raw_readings
