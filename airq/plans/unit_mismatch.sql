-- Readings whose unit is NULL or differs from their pollutant's limit unit (DuckDB).
SELECT m.parameter, m.unit, CAST(COUNT(*) AS BIGINT) AS rows, ANY_VALUE(t.unit) AS expected_unit
FROM measurements m JOIN pollutant_thresholds t ON m.parameter = t.parameter
WHERE m.unit IS NULL OR m.unit <> t.unit
GROUP BY m.parameter, m.unit
