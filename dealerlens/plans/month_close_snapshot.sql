-- Dealer monthly sales as known at 2019-01-06 00:00 UTC.
WITH known AS (
    SELECT * FROM dealer_sales WHERE (loaded_at AT TIME ZONE 'UTC') <= TIMESTAMP '2019-01-06 00:00:00'
), current_version AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM known)
    WHERE rn = 1
)
SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
       CAST(SUM(value) AS DECIMAL(26, 2)) AS total_sales, COUNT(*) AS lines
FROM current_version GROUP BY 1, 2
