-- Dealer-months with sales but no objective row for that dealer and month.
SELECT dealernumber, CAST(date_trunc('month', calendardate) AS DATE) AS month_start,
       COUNT(*) AS lines, CAST(SUM(value) AS DECIMAL(26, 2)) AS total_sales
FROM dealer_sales s
WHERE NOT EXISTS (SELECT 1 FROM dealer_objectives o
                  WHERE o.dealer = s.dealernumber AND o.month = strftime(s.calendardate, '%Y%m'))
GROUP BY 1, 2
