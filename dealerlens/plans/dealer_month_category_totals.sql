-- Per dealer and month: sums over every (sale line, catalog listing) pair,
-- split into tire, non-tire and uncategorised listings.
SELECT s.dealernumber,
       CAST(date_trunc('month', s.calendardate) AS DATE) AS month_start,
       CAST(SUM(s.value) FILTER (WHERE NOT (lower(p.part_category_2) LIKE '%tires%')) AS DECIMAL(26, 2)) AS non_tire_value,
       CAST(SUM(s.units) FILTER (WHERE NOT (lower(p.part_category_2) LIKE '%tires%')) AS BIGINT) AS non_tire_units,
       CAST(SUM(s.value) FILTER (WHERE lower(p.part_category_2) LIKE '%tires%') AS DECIMAL(26, 2)) AS tire_value,
       CAST(SUM(s.units) FILTER (WHERE lower(p.part_category_2) LIKE '%tires%') AS BIGINT) AS tire_units,
       COUNT(*) FILTER (WHERE NOT (lower(p.part_category_2) LIKE '%tires%')) AS non_tire_pairs,
       COUNT(*) FILTER (WHERE lower(p.part_category_2) LIKE '%tires%') AS tire_pairs
FROM dealer_sales s
JOIN part_catalog p ON s.part_number = p.part_number
GROUP BY 1, 2
