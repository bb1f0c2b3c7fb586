-- Every sale line as stored, with its sale month.
SELECT *, CAST(date_trunc('month', calendardate) AS DATE) AS sale_month FROM dealer_sales
