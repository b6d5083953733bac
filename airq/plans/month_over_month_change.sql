-- uses: monthly_trend
-- Monthly means with the previous calendar month's mean and the change (DuckDB).
SELECT m.city, m.parameter, m.month, m.monthly_avg, p.monthly_avg AS prev_month_avg,
       CAST(m.monthly_avg - p.monthly_avg AS DECIMAL(13,2)) AS change
FROM monthly_trend m LEFT JOIN monthly_trend p
  ON p.city = m.city AND p.parameter = m.parameter
 AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
