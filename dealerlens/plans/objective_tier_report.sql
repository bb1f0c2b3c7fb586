-- Tier 1 to 4 from non-tire sales (every catalog listing and objective row
-- counted) against the trimmed sales objective.
WITH grouped AS (
    SELECT s.dealernumber,
           CAST(date_trunc('month', s.calendardate) AS DATE) AS m,
           o.sales_obj,
           CAST(SUM(s.value) AS DECIMAL(20, 2)) AS s
    FROM dealer_sales s
    JOIN part_catalog p ON s.part_number = p.part_number
    JOIN dealer_objectives o
      ON o.dealer = s.dealernumber AND o.month = strftime(s.calendardate, '%Y%m')
    WHERE NOT (lower(p.part_category_2) LIKE '%tires%')
    GROUP BY 1, 2, 3
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(sales_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(sales_obj) AS DECIMAL(24, 13)) END AS o
    FROM grouped
)
SELECT 'NATIONAL' AS nation, m AS from_period, last_day(m) AS to_period, 1 AS compute_period,
       dealernumber AS dealer, strftime(m, '%Y %B') AS month_of_sale,
       CASE WHEN s < 0.9 * o THEN 'Tier 1'
            WHEN s < o THEN 'Tier 2'
            WHEN s <= 1.25 * o THEN 'Tier 3'
            ELSE 'Tier 4' END AS tier_level
FROM parsed
