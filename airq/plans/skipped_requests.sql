-- uses: split_responses
-- Requests whose final attempt failed or returned an unusable body, with the reason (DuckDB).
SELECT endpoint, location_id, sensor_id, date_from, date_to, page, final_status, attempts,
       CASE WHEN final_status = 429 THEN 'rate_limited' WHEN final_status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM split_responses WHERE NOT usable
