-- One record per dealer number with listings, activity, names and regions.
SELECT dealernumber, COUNT(*) AS listings,
       bool_or(terminationdate IS NULL) AS active,
       MAX(terminationdate) AS last_termination,
       list_sort(list_distinct(list(dealername))) AS names,
       list_sort(list_distinct(list(region))) AS regions
FROM dealer_master
GROUP BY 1
