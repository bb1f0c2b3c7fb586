-- The merge target: the latest version of every sale line.
SELECT sale_id, dealernumber, part_number, calendardate, value, units, loaded_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn FROM dealer_sales)
WHERE rn = 1
