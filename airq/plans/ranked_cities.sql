-- uses: city_overall_ranking
-- The city ranking in severity order with positions (DuckDB).
SELECT *, CAST(row_number() OVER (ORDER BY avg_times_who_limit DESC NULLS LAST, city) AS INTEGER) AS position
FROM city_overall_ranking
