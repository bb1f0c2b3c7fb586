-- Every arriving line with a missing part number, value or units, with the first rule broken.
SELECT *, CASE WHEN part_number IS NULL THEN 'missing part_number'
               WHEN value IS NULL THEN 'missing value' ELSE 'missing units' END AS reason
FROM dealer_sales
WHERE part_number IS NULL OR value IS NULL OR units IS NULL
