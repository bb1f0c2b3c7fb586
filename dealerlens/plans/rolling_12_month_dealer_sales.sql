-- Trailing twelve calendar months of sales per dealer at each month it sold.
WITH monthly AS (
    SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
           SUM(value) AS month_sales
    FROM dealer_sales GROUP BY 1, 2
)
SELECT a.dealernumber, a.month_start, CAST(a.month_sales AS DECIMAL(26, 2)) AS month_sales,
       CAST(SUM(b.month_sales) AS DECIMAL(36, 2)) AS trailing_sales,
       CAST(COUNT(*) AS INTEGER) AS months_with_sales
FROM monthly a
JOIN monthly b ON a.dealernumber = b.dealernumber
 AND b.month_start > a.month_start - INTERVAL 12 MONTH AND b.month_start <= a.month_start
GROUP BY a.dealernumber, a.month_start, a.month_sales
