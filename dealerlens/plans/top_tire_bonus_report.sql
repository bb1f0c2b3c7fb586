-- The ten dealers with most tire units per month nationwide (NULL first,
-- ties by dealer number), earning three per unit.
WITH grouped AS (
    SELECT s.dealernumber,
           CAST(date_trunc('month', s.calendardate) AS DATE) AS m,
           SUM(s.units) AS u
    FROM dealer_sales s
    JOIN part_catalog p ON s.part_number = p.part_number
    WHERE lower(p.part_category_2) LIKE '%tires%'
    GROUP BY 1, 2
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY m ORDER BY u DESC NULLS FIRST, dealernumber) AS rn
    FROM grouped
)
SELECT 'NATIONAL' AS nation, m AS from_period, last_day(m) AS to_period, 1 AS compute_period,
       strftime(m, '%Y %B') AS month_of_sale, dealernumber AS dealer,
       CAST(u AS BIGINT) AS total_units_sold, CAST(u * 3 AS BIGINT) AS additional_top_10_incentive
FROM ranked
WHERE rn <= 10
ORDER BY month_of_sale, u DESC NULLS FIRST
