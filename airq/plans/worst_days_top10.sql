-- uses: city_daily_aqi
-- Each city's ten worst pollutant-days by WHO multiple (DuckDB).
SELECT city, CAST(rank AS INTEGER) AS rank, parameter, date, avg_value, times_who_limit, aqi_category FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY times_who_limit DESC, date, parameter) AS rank
  FROM city_daily_aqi WHERE times_who_limit IS NOT NULL
) WHERE rank <= 10
