-- Current versions of sale lines that pass validation, with their sale month.
WITH current_version AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn
                   FROM dealer_sales)
    WHERE rn = 1
)
SELECT sale_id, dealernumber, part_number, calendardate, value, units, loaded_at,
       CAST(date_trunc('month', calendardate) AS DATE) AS sale_month
FROM current_version
WHERE part_number IS NOT NULL AND value IS NOT NULL AND units IS NOT NULL
