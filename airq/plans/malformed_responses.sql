-- Status-200 responses whose body is not a JSON object with a results array, once each (DuckDB).
WITH d AS (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE status = 200)
SELECT response_id, endpoint, location_id, sensor_id, fetched_at, CAST(length(body) AS INTEGER) AS body_chars
FROM d
WHERE NOT (CASE WHEN body IS NOT NULL AND json_valid(body)
                THEN json_type(body) = 'OBJECT' AND COALESCE(json_type(body, '$.results') = 'ARRAY', false)
                ELSE false END)
