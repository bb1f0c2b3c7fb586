-- The five columns the reports read, every row kept.
SELECT dealernumber, calendardate, part_number, value, units FROM dealer_sales
