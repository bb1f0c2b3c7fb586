-- Parts listed more than once, with distinct categories and class conflicts.
SELECT part_number, COUNT(*) AS listings,
       COUNT(DISTINCT part_category_2) AS distinct_categories,
       bool_or(part_category_2 IS NULL) AS has_null,
       coalesce(bool_or(lower(part_category_2) LIKE '%tires%'), false)
         AND coalesce(bool_or(NOT (lower(part_category_2) LIKE '%tires%')), false) AS class_conflict
FROM part_catalog
GROUP BY 1
HAVING COUNT(*) > 1
