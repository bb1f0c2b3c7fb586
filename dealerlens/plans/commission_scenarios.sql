-- Total parts commission under three alternative rate sets.
WITH grouped AS (
    SELECT s.dealernumber, CAST(date_trunc('month', s.calendardate) AS DATE) AS m, o.sales_obj,
           CAST(SUM(s.value) AS DECIMAL(20, 2)) AS s
    FROM dealer_sales s
    JOIN part_catalog p ON s.part_number = p.part_number
    JOIN dealer_objectives o ON o.dealer = s.dealernumber AND o.month = strftime(s.calendardate, '%Y%m')
    WHERE NOT (lower(p.part_category_2) LIKE '%tires%')
    GROUP BY 1, 2, 3
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(sales_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(sales_obj) AS DECIMAL(24, 13)) END AS o FROM grouped
)
SELECT 1 AS scenario_id, CAST(0.05 AS DECIMAL(6, 4)) AS r1, CAST(0.06 AS DECIMAL(6, 4)) AS r2,
       CAST(0.07 AS DECIMAL(6, 4)) AS r3,
       CAST(SUM(CASE WHEN s < 0.9 * o THEN 0 WHEN s < o THEN 0.05 * s WHEN s <= 1.25 * o THEN 0.05 * s + 0.06 * (s - o) ELSE 0.05 * s + 0.06 * (s - o) + 0.07 * (s - 1.25 * o) END) AS DECIMAL(38, 18)) AS total_commission,
       COUNT(*) FILTER (WHERE (CASE WHEN s < 0.9 * o THEN 0 WHEN s < o THEN 0.05 * s WHEN s <= 1.25 * o THEN 0.05 * s + 0.06 * (s - o) ELSE 0.05 * s + 0.06 * (s - o) + 0.07 * (s - 1.25 * o) END) > 0) AS paid_rows
FROM parsed
UNION ALL
SELECT 2 AS scenario_id, CAST(0.04 AS DECIMAL(6, 4)) AS r1, CAST(0.06 AS DECIMAL(6, 4)) AS r2,
       CAST(0.08 AS DECIMAL(6, 4)) AS r3,
       CAST(SUM(CASE WHEN s < 0.9 * o THEN 0 WHEN s < o THEN 0.04 * s WHEN s <= 1.25 * o THEN 0.04 * s + 0.06 * (s - o) ELSE 0.04 * s + 0.06 * (s - o) + 0.08 * (s - 1.25 * o) END) AS DECIMAL(38, 18)) AS total_commission,
       COUNT(*) FILTER (WHERE (CASE WHEN s < 0.9 * o THEN 0 WHEN s < o THEN 0.04 * s WHEN s <= 1.25 * o THEN 0.04 * s + 0.06 * (s - o) ELSE 0.04 * s + 0.06 * (s - o) + 0.08 * (s - 1.25 * o) END) > 0) AS paid_rows
FROM parsed
UNION ALL
SELECT 3 AS scenario_id, CAST(0.05 AS DECIMAL(6, 4)) AS r1, CAST(0.05 AS DECIMAL(6, 4)) AS r2,
       CAST(0.05 AS DECIMAL(6, 4)) AS r3,
       CAST(SUM(CASE WHEN s < 0.9 * o THEN 0 WHEN s < o THEN 0.05 * s WHEN s <= 1.25 * o THEN 0.05 * s + 0.05 * (s - o) ELSE 0.05 * s + 0.05 * (s - o) + 0.05 * (s - 1.25 * o) END) AS DECIMAL(38, 18)) AS total_commission,
       COUNT(*) FILTER (WHERE (CASE WHEN s < 0.9 * o THEN 0 WHEN s < o THEN 0.05 * s WHEN s <= 1.25 * o THEN 0.05 * s + 0.05 * (s - o) ELSE 0.05 * s + 0.05 * (s - o) + 0.05 * (s - 1.25 * o) END) > 0) AS paid_rows
FROM parsed
