-- Year-over-year growth of units sold per dealer and month.
WITH monthly AS (
    SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
           CAST(SUM(units) AS BIGINT) AS units
    FROM dealer_sales GROUP BY 1, 2
)
SELECT a.dealernumber, a.month_start, a.units, b.units AS prior_units,
       CASE WHEN b.units IS NULL OR b.units = 0 THEN NULL
            ELSE CAST(a.units - b.units AS DOUBLE) / b.units END AS growth
FROM monthly a
LEFT JOIN monthly b ON a.dealernumber = b.dealernumber AND a.month_start = b.month_start + INTERVAL 12 MONTH
