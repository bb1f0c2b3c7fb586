-- Dealer-months more than three sample deviations from the dealer's other months.
WITH monthly AS (
    SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
           CAST(SUM(value) AS DECIMAL(26, 2)) AS total_sales
    FROM dealer_sales GROUP BY 1, 2
    HAVING SUM(value) IS NOT NULL
), others AS (
    SELECT a.dealernumber, a.month_start, a.total_sales,
           COUNT(*) AS n, AVG(CAST(b.total_sales AS DOUBLE)) AS mean,
           STDDEV_SAMP(CAST(b.total_sales AS DOUBLE)) AS sd
    FROM monthly a JOIN monthly b ON a.dealernumber = b.dealernumber AND a.month_start <> b.month_start
    GROUP BY 1, 2, 3
)
SELECT dealernumber, month_start, total_sales, mean, sd,
       (CAST(total_sales AS DOUBLE) - mean) / sd AS z
FROM others
WHERE n >= 6 AND sd > 0 AND abs((CAST(total_sales AS DOUBLE) - mean) / sd) > 3
