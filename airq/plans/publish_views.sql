-- uses: city_daily_avg, city_daily_aqi, city_summary_stats, monthly_trend, weekday_pattern, city_overall_ranking
-- Rows each published analytics view returns (DuckDB).
SELECT 'city_daily_avg' AS view_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM city_daily_avg
UNION ALL SELECT 'city_daily_aqi', COUNT(*) FROM city_daily_aqi
UNION ALL SELECT 'city_summary_stats', COUNT(*) FROM city_summary_stats
UNION ALL SELECT 'monthly_trend', COUNT(*) FROM monthly_trend
UNION ALL SELECT 'weekday_pattern', COUNT(*) FROM weekday_pattern
UNION ALL SELECT 'city_overall_ranking', COUNT(*) FROM city_overall_ranking
