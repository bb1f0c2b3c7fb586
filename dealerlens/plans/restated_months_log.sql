-- Dealer-months whose total changed after the month's close (last day + 6 days, 00:00 UTC).
WITH versions AS (
    SELECT DISTINCT sale_id, dealernumber, part_number, calendardate, value, units,
           loaded_at AT TIME ZONE 'UTC' AS loaded
    FROM dealer_sales
), months AS (
    SELECT DISTINCT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS m FROM versions
), closes AS (
    SELECT DISTINCT CAST(date_trunc('month', calendardate) AS DATE) AS m,
           CAST(last_day(calendardate) + 6 AS TIMESTAMP) AS close
    FROM versions
), known_at_close AS (
    SELECT v.*, c.m AS close_month, c.close,
           ROW_NUMBER() OVER (PARTITION BY v.sale_id, c.m ORDER BY v.loaded DESC) AS rn
    FROM versions v JOIN closes c ON v.loaded < c.close
), closed AS (
    SELECT dealernumber, close_month AS m, SUM(value) AS closed_sales
    FROM known_at_close
    WHERE rn = 1 AND CAST(date_trunc('month', calendardate) AS DATE) = close_month
    GROUP BY 1, 2
), final_versions AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY loaded DESC) AS rn FROM versions)
    WHERE rn = 1
), final AS (
    SELECT f.dealernumber, CAST(date_trunc('month', f.calendardate) AS DATE) AS m,
           SUM(f.value) AS final_sales,
           COUNT(*) FILTER (WHERE f.loaded >= CAST(last_day(f.calendardate) + 6 AS TIMESTAMP)) AS late_lines
    FROM final_versions f GROUP BY 1, 2
)
SELECT mo.dealernumber, mo.m AS month_start,
       CAST(c.closed_sales AS DECIMAL(26, 2)) AS closed_sales,
       CAST(f.final_sales AS DECIMAL(26, 2)) AS final_sales,
       coalesce(f.late_lines, 0) AS late_lines
FROM months mo
LEFT JOIN closed c ON c.dealernumber = mo.dealernumber AND c.m = mo.m
LEFT JOIN final f ON f.dealernumber = mo.dealernumber AND f.m = mo.m
WHERE c.closed_sales IS DISTINCT FROM f.final_sales
