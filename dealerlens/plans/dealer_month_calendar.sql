-- Every master dealer by every month of the sales span, with zero months.
WITH bounds AS (
    SELECT CAST(date_trunc('month', MIN(calendardate)) AS DATE) AS lo,
           CAST(date_trunc('month', MAX(calendardate)) AS DATE) AS hi
    FROM dealer_sales
), months AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM bounds
), dealers AS (
    SELECT dealernumber, bool_or(terminationdate IS NULL) AS active FROM dealer_master GROUP BY 1
), monthly AS (
    SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
           SUM(value) AS total_sales, COUNT(*) AS lines
    FROM dealer_sales GROUP BY 1, 2
)
SELECT d.dealernumber, m.month_start,
       CAST(coalesce(x.total_sales, 0) AS DECIMAL(26, 2)) AS total_sales,
       coalesce(x.lines, 0) AS lines, d.active
FROM dealers d CROSS JOIN months m
LEFT JOIN monthly x ON x.dealernumber = d.dealernumber AND x.month_start = m.month_start
