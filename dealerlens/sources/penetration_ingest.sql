-- Typed penetration: trimmed keys, parsed months and shares, repeats counted.
WITH parsed AS (
    SELECT trim(dealer) AS dealer,
           CASE WHEN regexp_full_match(month, '[0-9]{1,2} [0-9]{4}')
                 AND CAST(split_part(month, ' ', 1) AS INT) BETWEEN 1 AND 12
                THEN make_date(CAST(split_part(month, ' ', 2) AS INT),
                               CAST(split_part(month, ' ', 1) AS INT), 1) END AS month_start,
           penetration AS raw,
           CASE WHEN regexp_full_match(trim(penetration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(penetration) AS DECIMAL(26, 18)) END AS penetration
    FROM dealer_penetration
)
SELECT dealer, month_start, penetration, COUNT(*) AS rows
FROM parsed
WHERE dealer IS NOT NULL AND dealer <> '' AND month_start IS NOT NULL
  AND (raw IS NULL OR (penetration IS NOT NULL AND penetration BETWEEN 0 AND 1))
GROUP BY 1, 2, 3
