-- One row per catalog part number with its tire, non-tire and NULL listings.
SELECT part_number,
       COUNT(*) AS listings,
       COUNT(*) FILTER (WHERE lower(part_category_2) LIKE '%tires%') AS tire_listings,
       COUNT(*) FILTER (WHERE NOT (lower(part_category_2) LIKE '%tires%')) AS non_tire_listings,
       COUNT(*) FILTER (WHERE part_category_2 IS NULL) AS null_listings
FROM part_catalog
GROUP BY 1
