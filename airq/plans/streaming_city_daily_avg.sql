-- uses: city_daily_avg
-- A stream over all measurements ends with exactly the city daily averages (DuckDB).
SELECT * FROM city_daily_avg
