-- National sales rank (ties share, gaps follow) and percentile per dealer-month.
WITH monthly AS (
    SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
           CAST(SUM(value) AS DECIMAL(26, 2)) AS total_sales
    FROM dealer_sales GROUP BY 1, 2
    HAVING SUM(value) IS NOT NULL
)
SELECT dealernumber, month_start, total_sales,
       CAST(RANK() OVER (PARTITION BY month_start ORDER BY total_sales DESC) AS INTEGER) AS sales_rank,
       COUNT(*) OVER (PARTITION BY month_start) AS dealers,
       CASE WHEN COUNT(*) OVER (PARTITION BY month_start) = 1 THEN 0.0
            ELSE CAST(RANK() OVER (PARTITION BY month_start ORDER BY total_sales DESC) - 1 AS DOUBLE)
                 / (COUNT(*) OVER (PARTITION BY month_start) - 1) END AS percentile
FROM monthly
