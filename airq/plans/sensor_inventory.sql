-- uses: split_responses
-- One row per sensor in each station's usable final sensor list (DuckDB).
WITH f AS (SELECT location_id, final_response_id FROM split_responses WHERE endpoint = 'sensors' AND usable),
b AS (SELECT DISTINCT ON (response_id) response_id, body FROM api_responses),
e AS (
  SELECT f.location_id, t.i AS pos, json_extract(b.body, '$.results[' || t.i || ']') AS el
  FROM f JOIN b ON b.response_id = f.final_response_id,
       range(CAST(json_array_length(b.body, '$.results') AS BIGINT)) t(i)
)
SELECT location_id, TRY_CAST(json_extract_string(el, '$.id') AS BIGINT) AS sensor_id,
       json_extract_string(el, '$.parameter.name') AS parameter, json_extract_string(el, '$.parameter.units') AS unit,
       COALESCE(json_extract_string(el, '$.parameter.name') IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3'), false) AS core
FROM e
