-- Monthly sales value per dealer over all parts, with the period envelope.
SELECT 'NATIONAL' AS nation,
       CAST(date_trunc('month', calendardate) AS DATE) AS from_period,
       last_day(calendardate) AS to_period,
       1 AS compute_period,
       dealernumber AS dealer,
       CAST(SUM(value) AS DECIMAL(26, 2)) AS total_sales,
       strftime(calendardate, '%Y %B') AS month_of_sale
FROM dealer_sales
GROUP BY 2, 3, 5, 7
