-- Per region and parsed month: reporting dealers, mean share, threshold and passers.
WITH pairs AS (
    SELECT pe.dealer, pe.month, e.dealernumber, e.dealername, e.region,
           CASE WHEN regexp_full_match(trim(pe.penetration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(pe.penetration) AS DECIMAL(26, 18)) END AS p,
           CASE WHEN regexp_full_match(pe.month, '[0-9]{1,2} [0-9]{4}')
                 AND CAST(split_part(pe.month, ' ', 1) AS INT) BETWEEN 1 AND 12
                THEN make_date(CAST(split_part(pe.month, ' ', 2) AS INT),
                               CAST(split_part(pe.month, ' ', 1) AS INT), 1) END AS ms
    FROM dealer_penetration pe
    JOIN dealer_master e ON e.dealernumber = trim(pe.dealer)
    WHERE e.terminationdate IS NULL
)
SELECT region, ms AS month_start, COUNT(*) AS pairs, COUNT(p) AS valid,
       CAST(SUM(p) AS DOUBLE) / NULLIF(COUNT(p), 0) AS mean_p,
       0.9 * CAST(SUM(p) AS DOUBLE) / NULLIF(COUNT(p), 0) AS threshold,
       COUNT(*) FILTER (WHERE p * (SELECT COUNT(q.p) FROM pairs q WHERE q.region IS NOT DISTINCT FROM pairs.region AND q.ms IS NOT DISTINCT FROM pairs.ms)
                              > 0.9 * (SELECT SUM(q.p) FROM pairs q WHERE q.region IS NOT DISTINCT FROM pairs.region AND q.ms IS NOT DISTINCT FROM pairs.ms)) AS above
FROM pairs
GROUP BY 1, 2
