-- Per sale month: lines and value, and the part loaded after the month's close.
SELECT CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
       COUNT(*) AS lines, CAST(SUM(value) AS DECIMAL(26, 2)) AS total_sales,
       COUNT(*) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC') >= CAST(last_day(calendardate) + 6 AS TIMESTAMP)) AS late_lines,
       CAST(coalesce(SUM(value) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC') >= CAST(last_day(calendardate) + 6 AS TIMESTAMP)), 0)
            AS DECIMAL(26, 2)) AS late_sales,
       CAST(COUNT(*) FILTER (WHERE (loaded_at AT TIME ZONE 'UTC') >= CAST(last_day(calendardate) + 6 AS TIMESTAMP)) AS DOUBLE)
           / COUNT(*) AS late_share
FROM dealer_sales
GROUP BY 1
