-- Lines whose sale date is older than the greatest sale date of earlier loads minus 7 days.
SELECT sale_id, dealernumber, part_number, calendardate, value, units, loaded_at, watermark
FROM (
    SELECT *, CAST(MAX(calendardate) OVER (ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING
                                           AND INTERVAL 1 MICROSECOND PRECEDING) - 7 AS DATE) AS watermark
    FROM dealer_sales
)
WHERE calendardate < watermark
