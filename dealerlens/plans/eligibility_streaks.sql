-- Maximal runs of consecutive eligible months per trimmed dealer key.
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
), peers AS (
    SELECT *, SUM(p) OVER (PARTITION BY region, month) AS ps,
              COUNT(p) OVER (PARTITION BY region, month) AS pn
    FROM pairs
), months AS (
    SELECT trim(dealer) AS dealer, ms, bool_or(coalesce(p * pn > 0.9 * ps, false)) AS ok
    FROM peers WHERE ms IS NOT NULL GROUP BY 1, 2
), runs AS (
    SELECT dealer, ms, year(ms) * 12 + month(ms)
                       - ROW_NUMBER() OVER (PARTITION BY dealer ORDER BY ms) AS island
    FROM months WHERE ok
)
SELECT dealer, MIN(ms) AS streak_start, MAX(ms) AS streak_end, CAST(COUNT(*) AS INTEGER) AS months
FROM runs GROUP BY dealer, island
