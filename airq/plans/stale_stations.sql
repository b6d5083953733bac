-- uses: catalog_current
-- Stations whose last update is missing or more than three days before 2026-06-30T00:00Z (DuckDB).
WITH c AS (SELECT station_id, name, TRY_CAST(datetime_last.utc AS TIMESTAMPTZ) AS last_updated FROM catalog_current)
SELECT station_id, name, last_updated,
       CAST(floor((epoch(TIMESTAMPTZ '2026-06-30 00:00:00+00') - epoch(last_updated)) / 86400) AS INTEGER) AS days_silent
FROM c WHERE last_updated IS NULL OR last_updated < TIMESTAMPTZ '2026-06-27 00:00:00+00'
