-- The dealer monthly sales report as the text its CSV export carries.
SELECT 'NATIONAL' AS nation,
       strftime(CAST(date_trunc('month', calendardate) AS DATE), '%Y-%m-%d') AS from_period,
       strftime(last_day(calendardate), '%Y-%m-%d') AS to_period,
       '1' AS compute_period,
       dealernumber AS dealer,
       CAST(CAST(SUM(value) AS DECIMAL(26, 2)) AS VARCHAR) AS total_sales,
       strftime(calendardate, '%Y %B') AS month_of_sale
FROM dealer_sales
GROUP BY 2, 3, 5, 7
