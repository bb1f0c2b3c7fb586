-- Parts commission counting each sale once per part class.
WITH classes AS (
    SELECT DISTINCT part_number, lower(part_category_2) LIKE '%tires%' AS is_tire
    FROM part_catalog WHERE part_category_2 IS NOT NULL
), grouped AS (
    SELECT s.dealernumber, CAST(date_trunc('month', s.calendardate) AS DATE) AS m, o.sales_obj,
           CAST(SUM(s.value) AS DECIMAL(20, 2)) AS s
    FROM dealer_sales s
    JOIN classes c ON s.part_number = c.part_number AND NOT c.is_tire
    JOIN dealer_objectives o ON o.dealer = s.dealernumber AND o.month = strftime(s.calendardate, '%Y%m')
    GROUP BY 1, 2, 3
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(sales_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(sales_obj) AS DECIMAL(24, 13)) END AS o FROM grouped
)
SELECT 'NATIONAL' AS nation, m AS from_period, last_day(m) AS to_period, 1 AS compute_period,
       dealernumber AS dealer, strftime(m, '%Y %B') AS month_of_incentive,
       CAST(CASE WHEN s < 0.9 * o THEN 0 WHEN s < o THEN 0.05 * s WHEN s <= 1.25 * o THEN 0.05 * s + 0.06 * (s - o) ELSE 0.05 * s + 0.06 * (s - o) + 0.07 * (s - 1.25 * o) END AS DECIMAL(38, 18)) AS parts_incentive
FROM parsed
