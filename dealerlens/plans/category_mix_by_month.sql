-- Monthly sales per normalised part category, with unlisted and unclassified parts.
WITH categories AS (
    SELECT DISTINCT part_number, coalesce(lower(trim(part_category_2)), 'unclassified') AS category
    FROM part_catalog
)
SELECT CAST(date_trunc('month', s.calendardate) AS DATE) AS month_start,
       coalesce(c.category, 'unlisted') AS category,
       CAST(SUM(s.value) AS DECIMAL(26, 2)) AS total_sales, CAST(SUM(s.units) AS BIGINT) AS total_units,
       COUNT(*) AS lines
FROM dealer_sales s LEFT JOIN categories c ON s.part_number = c.part_number
GROUP BY 1, 2
