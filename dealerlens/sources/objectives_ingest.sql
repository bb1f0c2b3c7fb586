-- Typed objectives: valid rows parsed, exact repeats collapsed, versions per dealer-month.
WITH valid AS (
    SELECT * FROM dealer_objectives
    WHERE regexp_full_match(month, '[0-9]{4}[0-9]{2}')
      AND CAST(substr(month, 5, 2) AS INT) BETWEEN 1 AND 12
      AND coalesce(regexp_full_match(trim(sales_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)
      AND coalesce(regexp_full_match(trim(tires_tier_1_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)
      AND coalesce(regexp_full_match(trim(tires_tier_2_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)
      AND coalesce(regexp_full_match(trim(tires_tier_3_obj), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false)
), parsed AS (
    SELECT DISTINCT dealer,
           make_date(CAST(substr(month, 1, 4) AS INT), CAST(substr(month, 5, 2) AS INT), 1) AS month_start,
           TRY_CAST(trim(sales_obj) AS DECIMAL(24, 13)) AS sales_obj,
           TRY_CAST(trim(tires_tier_1_obj) AS DECIMAL(24, 13)) AS tires_tier_1_obj,
           TRY_CAST(trim(tires_tier_2_obj) AS DECIMAL(24, 13)) AS tires_tier_2_obj,
           TRY_CAST(trim(tires_tier_3_obj) AS DECIMAL(24, 13)) AS tires_tier_3_obj
    FROM valid
)
SELECT *, COUNT(*) OVER (PARTITION BY dealer, month_start) AS versions FROM parsed
