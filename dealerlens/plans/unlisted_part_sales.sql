-- Sale lines whose part number has no catalog row, per dealer, month and part.
SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start, part_number,
       COUNT(*) AS lines, CAST(SUM(value) AS DECIMAL(26, 2)) AS total_value,
       CAST(SUM(units) AS BIGINT) AS total_units
FROM dealer_sales s
WHERE NOT EXISTS (SELECT 1 FROM part_catalog p WHERE p.part_number = s.part_number)
GROUP BY 1, 2, 3
