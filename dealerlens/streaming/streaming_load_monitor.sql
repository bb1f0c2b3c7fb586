-- Per UTC load day: rows, re-deliveries, corrections, oldest sale age and months touched.
WITH rows AS (
    SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date,
           MIN(loaded_at) OVER (PARTITION BY sale_id) AS first_load,
           ROW_NUMBER() OVER (PARTITION BY sale_id, loaded_at) AS copy_no
    FROM dealer_sales
)
SELECT load_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE copy_no > 1) AS repeats,
       COUNT(*) FILTER (WHERE loaded_at > first_load) AS corrections,
       CAST(MAX(load_date - calendardate) AS INTEGER) AS max_age_days,
       COUNT(DISTINCT date_trunc('month', calendardate)) AS months_touched
FROM rows GROUP BY 1
