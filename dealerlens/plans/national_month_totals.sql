-- Network-wide monthly totals over all sale lines as stored.
SELECT CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
       CAST(SUM(value) AS DECIMAL(26, 2)) AS total_sales, CAST(SUM(units) AS BIGINT) AS total_units,
       COUNT(*) AS lines, COUNT(DISTINCT dealernumber) AS dealers,
       COUNT(*) FILTER (WHERE value < 0) AS return_lines
FROM dealer_sales
GROUP BY 1
