-- The ten best-selling parts by value per region and month.
WITH per_part AS (
    SELECT e.region, CAST(date_trunc('month', s.calendardate) AS DATE) AS month_start, s.part_number,
           SUM(s.value) AS part_sales
    FROM dealer_sales s JOIN dealer_master e ON s.dealernumber = e.dealernumber
    WHERE s.part_number IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING SUM(s.value) IS NOT NULL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY region, month_start
                                 ORDER BY part_sales DESC, part_number COLLATE "C") AS position
    FROM per_part
)
SELECT region, month_start, CAST(position AS INTEGER) AS position, part_number,
       CAST(part_sales AS DECIMAL(26, 2)) AS part_sales
FROM ranked WHERE position <= 10
