-- Active dealers' penetration rows flagged ELIGIBLE when the share is
-- strictly above 90% of the mean of their region and raw month text.
WITH pairs AS (
    SELECT pe.dealer, pe.month, e.region,
           CASE WHEN regexp_full_match(trim(pe.penetration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN TRY_CAST(trim(pe.penetration) AS DECIMAL(26, 18)) END AS p,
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
)
SELECT 'NATIONAL' AS nation, dealer, strftime(ms, '%Y %B') AS month_of_penetration,
       ms AS from_period, last_day(ms) AS to_period, 1 AS compute_period,
       CASE WHEN p * pn > 0.9 * ps THEN 'ELIGIBLE' ELSE 'NOT ELIGIBLE' END AS eligibility
FROM peers
