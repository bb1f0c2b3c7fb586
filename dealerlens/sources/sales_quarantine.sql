-- Current versions of sale lines that fail validation, with the first rule broken.
WITH current_version AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS rn
                   FROM dealer_sales)
    WHERE rn = 1
)
SELECT sale_id, dealernumber, part_number, calendardate, value, units, loaded_at,
       CASE WHEN part_number IS NULL THEN 'missing part_number'
            WHEN value IS NULL THEN 'missing value'
            ELSE 'missing units' END AS reason
FROM current_version
WHERE part_number IS NULL OR value IS NULL OR units IS NULL
