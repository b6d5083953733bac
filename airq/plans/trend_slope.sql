-- uses: city_daily_aqi
-- Least-squares slope of each series' daily average per 30 days (DuckDB).
SELECT city, parameter, CAST(COUNT(*) AS BIGINT) AS n_days, MIN(date) AS first_date, MAX(date) AS last_date,
       CASE WHEN COUNT(DISTINCT date) < 2 THEN NULL
            ELSE 30 * regr_slope(CAST(avg_value AS DOUBLE), CAST(date - DATE '1970-01-01' AS DOUBLE)) END
         AS slope_per_30_days
FROM city_daily_aqi GROUP BY city, parameter
