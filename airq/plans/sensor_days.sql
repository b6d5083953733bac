-- uses: split_responses, sensor_inventory
-- Every element of each usable final daily-values response, labelled from the sensor list (DuckDB).
WITH f AS (SELECT location_id, sensor_id, date_from, date_to, final_response_id FROM split_responses
           WHERE endpoint = 'days' AND usable),
b AS (SELECT DISTINCT ON (response_id) response_id, body FROM api_responses),
e AS (
  SELECT f.location_id, f.sensor_id, f.date_from, f.date_to, json_extract(b.body, '$.results[' || t.i || ']') AS el
  FROM f JOIN b ON b.response_id = f.final_response_id,
       range(CAST(json_array_length(b.body, '$.results') AS BIGINT)) t(i)
), lab AS (
  SELECT location_id, sensor_id, parameter, unit FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, sensor_id) AS rn FROM sensor_inventory
    WHERE sensor_id IS NOT NULL) WHERE rn = 1
)
SELECT e.location_id, e.sensor_id, e.date_from, e.date_to, lab.parameter, lab.unit,
       TRY_CAST(substr(json_extract_string(e.el, '$.period.datetimeFrom.local'), 1, 10) AS DATE) AS local_date,
       CASE WHEN json_type(e.el, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(e.el, '$.value') AS DOUBLE) END AS value
FROM e LEFT JOIN lab ON lab.location_id = e.location_id AND lab.sensor_id = e.sensor_id
