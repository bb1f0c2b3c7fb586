-- Monthly sales, units, selling dealers and lines per region over sale-master pairs.
SELECT e.region, CAST(date_trunc('month', s.calendardate) AS DATE) AS month_start,
       CAST(SUM(s.value) AS DECIMAL(26, 2)) AS total_sales, CAST(SUM(s.units) AS BIGINT) AS total_units,
       COUNT(DISTINCT s.dealernumber) AS dealers, COUNT(*) AS lines
FROM dealer_sales s JOIN dealer_master e ON s.dealernumber = e.dealernumber
GROUP BY 1, 2
