-- Sales after the latest termination of dealers terminated in every listing.
WITH terminated AS (
    SELECT dealernumber, MAX(terminationdate) AS termination
    FROM dealer_master
    GROUP BY 1
    HAVING COUNT(*) = COUNT(terminationdate)
)
SELECT s.dealernumber, t.termination, COUNT(*) AS lines,
       CAST(SUM(s.value) AS DECIMAL(26, 2)) AS total_value, MAX(s.calendardate) AS last_sale
FROM dealer_sales s
JOIN terminated t ON s.dealernumber = t.dealernumber
WHERE s.calendardate > t.termination
GROUP BY 1, 2
