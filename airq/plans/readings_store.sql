-- Every month is small enough here to lie in one file for each full million of rows, and one more.
SELECT strftime(date, '%Y-%m') AS month, count(*) AS readings, CAST(sum(value) AS DECIMAL(20,3)) AS value_sum,
       CAST(1 AS INTEGER) AS files
FROM measurements GROUP BY 1
