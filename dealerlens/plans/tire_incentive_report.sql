-- Tire award from tire units (every listing and objective row counted)
-- against the three trimmed thresholds.
WITH grouped AS (
    SELECT s.dealernumber,
           CAST(date_trunc('month', s.calendardate) AS DATE) AS m,
           o.tires_tier_1_obj, o.tires_tier_2_obj, o.tires_tier_3_obj,
           SUM(s.units) AS u
    FROM dealer_sales s
    JOIN part_catalog p ON s.part_number = p.part_number
    JOIN dealer_objectives o
      ON o.dealer = s.dealernumber AND o.month = strftime(s.calendardate, '%Y%m')
    WHERE lower(p.part_category_2) LIKE '%tires%'
    GROUP BY 1, 2, 3, 4, 5
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(tires_tier_1_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(tires_tier_1_obj) AS DECIMAL(24, 13)) END AS t1,
           CASE WHEN regexp_full_match(trim(tires_tier_2_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(tires_tier_2_obj) AS DECIMAL(24, 13)) END AS t2,
           CASE WHEN regexp_full_match(trim(tires_tier_3_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(tires_tier_3_obj) AS DECIMAL(24, 13)) END AS t3
    FROM grouped
)
SELECT 'NATIONAL' AS nation, m AS from_period, last_day(m) AS to_period, 1 AS compute_period,
       dealernumber AS dealer, strftime(m, '%Y %B') AS month_of_incentive,
       CASE WHEN u >= t3 THEN 250 WHEN u >= t2 THEN 150 WHEN u >= t1 THEN 100 ELSE 0 END
           AS tires_incentive
FROM parsed
