-- uses: monthly_trend
-- Each series' lowest-mean month (earliest on ties) and its breach share (DuckDB).
SELECT city, parameter, month AS best_month, monthly_avg, days_breached_who, days_in_month,
       CAST(CAST((2 * days_breached_who * 1000 + days_in_month) // (2 * days_in_month) AS DOUBLE) / 10 AS DECIMAL(5,1))
         AS pct_days_breached
FROM (
  SELECT *, row_number() OVER (PARTITION BY city, parameter ORDER BY monthly_avg, month) AS rn FROM monthly_trend
) WHERE rn = 1
