-- uses: split_responses
-- Requests, responses, rate limiting, failures, recoveries and unusable finals per endpoint (DuckDB).
WITH d AS (SELECT DISTINCT ON (response_id) * FROM api_responses),
per AS (
  SELECT endpoint, location_id, sensor_id, date_from, date_to, page,
         COUNT(*) FILTER (WHERE status = 429) AS limited, COUNT(*) FILTER (WHERE status <> 200) AS non_ok,
         MAX(attempt) AS max_attempt
  FROM d GROUP BY ALL
)
SELECT s.endpoint, CAST(COUNT(*) AS BIGINT) AS requests, CAST(SUM(s.attempts) AS BIGINT) AS responses,
       CAST(SUM(p.limited) AS BIGINT) AS rate_limited,
       CAST(COUNT(*) FILTER (WHERE s.final_status <> 200) AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE s.final_status = 200 AND p.non_ok > 0) AS BIGINT) AS recovered,
       CAST(COUNT(*) FILTER (WHERE NOT s.usable) AS BIGINT) AS unusable,
       CAST(MAX(p.max_attempt) AS INTEGER) AS max_attempt
FROM split_responses s JOIN per p
  ON s.endpoint = p.endpoint AND s.location_id = p.location_id AND s.sensor_id IS NOT DISTINCT FROM p.sensor_id
 AND s.date_from IS NOT DISTINCT FROM p.date_from AND s.date_to IS NOT DISTINCT FROM p.date_to
 AND s.page IS NOT DISTINCT FROM p.page
GROUP BY s.endpoint
