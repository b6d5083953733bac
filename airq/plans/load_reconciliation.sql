-- File lines against loaded rows per station and pollutant, where they differ (DuckDB).
WITH f AS (SELECT location_id, parameter, COUNT(*) AS n FROM raw_readings WHERE location_id IS NOT NULL GROUP BY ALL),
t AS (SELECT location_id, parameter, COUNT(*) AS n FROM measurements WHERE location_id IS NOT NULL GROUP BY ALL)
SELECT COALESCE(f.location_id, t.location_id) AS location_id, COALESCE(f.parameter, t.parameter) AS parameter,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS file_lines, CAST(COALESCE(t.n, 0) AS BIGINT) AS table_rows,
       CAST(COALESCE(t.n, 0) - COALESCE(f.n, 0) AS BIGINT) AS difference
FROM f FULL OUTER JOIN t ON f.location_id = t.location_id AND f.parameter IS NOT DISTINCT FROM t.parameter
WHERE COALESCE(t.n, 0) <> COALESCE(f.n, 0)
