-- Runs of at least seven missing days inside each station's pollutant series (DuckDB).
WITH d AS (SELECT DISTINCT location_id, parameter, date FROM measurements),
p AS (SELECT *, lag(date) OVER (PARTITION BY location_id, parameter ORDER BY date) AS prev FROM d)
SELECT location_id, parameter, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS gap_days
FROM p WHERE prev IS NOT NULL AND date - prev - 1 >= 7
