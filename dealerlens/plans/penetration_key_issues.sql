-- Penetration rows with the first key, month or value problem they show.
SELECT dealer, month, penetration, issue FROM (
    SELECT pe.*,
           CASE WHEN pe.dealer IS NULL OR trim(pe.dealer) = '' THEN 'null key'
                WHEN NOT EXISTS (SELECT 1 FROM dealer_master e WHERE e.dealernumber = trim(pe.dealer)) THEN 'unknown dealer'
                WHEN pe.dealer <> trim(pe.dealer) THEN 'padded key'
                WHEN NOT regexp_full_match(pe.month, '[0-9]{2} [0-9]{4}') THEN 'short month'
                WHEN pe.penetration IS NOT NULL
                 AND NOT coalesce(regexp_full_match(trim(pe.penetration), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                  AND TRY_CAST(trim(pe.penetration) AS DECIMAL(26, 18)) BETWEEN 0 AND 1, false)
                     THEN 'bad value'
           END AS issue
    FROM dealer_penetration pe
)
WHERE issue IS NOT NULL
