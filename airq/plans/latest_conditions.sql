-- uses: city_daily_aqi
-- Each city and pollutant's most recent daily row (DuckDB).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city, parameter ORDER BY date DESC) AS rn FROM city_daily_aqi
) WHERE rn = 1
