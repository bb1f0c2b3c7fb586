-- Non-tire sales still needed to reach the next tier boundary.
WITH grouped AS (
    SELECT s.dealernumber, CAST(date_trunc('month', s.calendardate) AS DATE) AS m, o.sales_obj,
           CAST(SUM(s.value) AS DECIMAL(20, 2)) AS s
    FROM dealer_sales s
    JOIN part_catalog p ON s.part_number = p.part_number
    JOIN dealer_objectives o ON o.dealer = s.dealernumber AND o.month = strftime(s.calendardate, '%Y%m')
    WHERE NOT (lower(p.part_category_2) LIKE '%tires%')
    GROUP BY 1, 2, 3
), tiers AS (
    SELECT *, CASE WHEN s < 0.9 * o THEN 'Tier 1' WHEN s < o THEN 'Tier 2'
                   WHEN s <= 1.25 * o THEN 'Tier 3' ELSE 'Tier 4' END AS tier_level
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(sales_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(sales_obj) AS DECIMAL(24, 13)) END AS o FROM grouped)
)
SELECT dealernumber AS dealer, m AS month_start, CAST(s AS DECIMAL(26, 2)) AS sales, o AS objective, tier_level,
       CAST(CASE WHEN s IS NULL OR o IS NULL THEN NULL
                 WHEN tier_level = 'Tier 1' THEN 0.9 * o - s
                 WHEN tier_level = 'Tier 2' THEN o - s
                 WHEN tier_level = 'Tier 3' THEN 1.25 * o - s END AS DECIMAL(38, 13)) AS gap
FROM tiers
