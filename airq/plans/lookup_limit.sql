-- uses: city_summary_stats
-- Per-city summary with each pollutant's limits and unit (DuckDB).
SELECT s.*, t.who_limit, t.cpcb_limit, t.unit
FROM city_summary_stats s LEFT JOIN pollutant_thresholds t ON s.parameter = t.parameter
