-- Monthly units per dealer and part, with the period envelope.
SELECT 'NATIONAL' AS nation,
       CAST(date_trunc('month', calendardate) AS DATE) AS from_period,
       last_day(calendardate) AS to_period,
       1 AS compute_period,
       dealernumber AS dealer,
       part_number,
       CAST(SUM(units) AS BIGINT) AS total_units_sold,
       strftime(calendardate, '%Y %B') AS month_of_sale
FROM dealer_sales
GROUP BY 2, 3, 5, 6, 8
