-- Part-level monthly totals summed per dealer-month against dealer-level totals.
WITH part_level AS (
    SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS m, part_number,
           SUM(value) AS v, SUM(units) AS u
    FROM dealer_sales GROUP BY 1, 2, 3
), by_part AS (
    SELECT dealernumber, m, SUM(v) AS part_total, SUM(u) AS units_part_total
    FROM part_level GROUP BY 1, 2
), by_dealer AS (
    SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS m,
           SUM(value) AS dealer_total, SUM(units) AS units_dealer_total
    FROM dealer_sales GROUP BY 1, 2
)
SELECT d.dealernumber, d.m AS month_start,
       CAST(p.part_total AS DECIMAL(36, 2)) AS part_total,
       CAST(d.dealer_total AS DECIMAL(26, 2)) AS dealer_total,
       CAST(p.units_part_total AS BIGINT) AS units_part_total,
       CAST(d.units_dealer_total AS BIGINT) AS units_dealer_total,
       (p.part_total IS NOT DISTINCT FROM d.dealer_total)
         AND (p.units_part_total IS NOT DISTINCT FROM d.units_dealer_total) AS matches
FROM by_dealer d JOIN by_part p ON p.dealernumber = d.dealernumber AND p.m = d.m
