-- Final national top-ten dealers by tire units per month, over current versions.
WITH current_version AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn
                   FROM dealer_sales)
    WHERE rn = 1
), totals AS (
    SELECT CAST(date_trunc('month', s.calendardate) AS DATE) AS month_start, s.dealernumber,
           SUM(s.units) AS tire_units
    FROM current_version s JOIN part_catalog p ON s.part_number = p.part_number
    WHERE lower(p.part_category_2) LIKE '%tires%'
    GROUP BY 1, 2
    HAVING SUM(s.units) IS NOT NULL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY month_start ORDER BY tire_units DESC, dealernumber) AS position
    FROM totals
)
SELECT month_start, CAST(position AS INTEGER) AS position, dealernumber, CAST(tire_units AS BIGINT) AS tire_units
FROM ranked WHERE position <= 10
