-- Dealer-months whose objective rows carry more than one distinct target tuple.
SELECT dealer, month, SUM(n) AS rows, COUNT(*) AS versions
FROM (SELECT dealer, month, sales_obj, tires_tier_1_obj, tires_tier_2_obj, tires_tier_3_obj,
             COUNT(*) AS n
      FROM dealer_objectives GROUP BY ALL)
GROUP BY 1, 2
HAVING COUNT(*) > 1
