-- Sale lines of dealer 77979 from 2017-01-01 (inclusive) to 2017-04-01 (exclusive).
SELECT * FROM dealer_sales
WHERE dealernumber = '77979' AND calendardate >= DATE '2017-01-01' AND calendardate < DATE '2017-04-01'
