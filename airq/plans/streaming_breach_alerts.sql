-- uses: city_daily_aqi
-- City pollutant-days above the WHO limit (DuckDB).
SELECT city, parameter, date, avg_value, times_who_limit, aqi_category
FROM city_daily_aqi WHERE breaches_who_limit = 1
