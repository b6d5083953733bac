-- Final outcome of each API request: latest fetched row, then attempt, then response id (DuckDB).
WITH d AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
v AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                 THEN json_type(body) = 'OBJECT' AND COALESCE(json_type(body, '$.results') = 'ARRAY', false)
                 ELSE false END AS valid_body
  FROM d
), r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY endpoint, location_id, sensor_id, date_from, date_to, page) AS attempts,
         row_number() OVER (PARTITION BY endpoint, location_id, sensor_id, date_from, date_to, page
                            ORDER BY fetched_at DESC, attempt DESC, response_id DESC) AS rn
  FROM v
)
SELECT endpoint, location_id, sensor_id, date_from, date_to, page, CAST(attempts AS BIGINT) AS attempts,
       status AS final_status, response_id AS final_response_id, (status = 200 AND valid_body) AS usable
FROM r WHERE rn = 1
