-- Dealers moving between tiers from one month to the next.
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
), usable AS (
    SELECT dealernumber, m, MIN(tier_level) AS tier FROM tiers GROUP BY 1, 2
    HAVING COUNT(DISTINCT tier_level) = 1
)
SELECT a.m AS from_month, a.tier AS from_tier, b.tier AS to_tier, COUNT(*) AS dealers
FROM usable a JOIN usable b ON a.dealernumber = b.dealernumber AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY 1, 2, 3
