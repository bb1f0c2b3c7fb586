-- Sales under dealer numbers missing from the dealer master.
SELECT dealernumber, COUNT(*) AS lines, CAST(SUM(value) AS DECIMAL(26, 2)) AS total_value,
       MIN(calendardate) AS first_date, MAX(calendardate) AS last_date
FROM dealer_sales s
WHERE NOT EXISTS (SELECT 1 FROM dealer_master e WHERE e.dealernumber = s.dealernumber)
GROUP BY 1
