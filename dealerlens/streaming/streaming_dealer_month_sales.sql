-- Final dealer-month totals over the current version of every sale line.
WITH current_version AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn
                   FROM dealer_sales)
    WHERE rn = 1
)
SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
       CAST(SUM(value) AS DECIMAL(26, 2)) AS total_sales, CAST(SUM(units) AS BIGINT) AS total_units,
       COUNT(*) AS lines
FROM current_version GROUP BY 1, 2
