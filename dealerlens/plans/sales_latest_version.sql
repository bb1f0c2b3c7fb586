-- The latest version of every sale line and how many versions it had.
SELECT sale_id, dealernumber, part_number, calendardate, value, units, loaded_at, versions
FROM (
    SELECT *, COUNT(DISTINCT loaded_at) OVER (PARTITION BY sale_id) AS versions,
           ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn
    FROM dealer_sales
)
WHERE rn = 1
