-- The precision of each match method with its Wilson score interval.
WITH labelled AS (
    SELECT match_method AS method,
           lower(regexp_replace(label, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) AS verdict
    FROM match_audits
    WHERE verdict IN ('y', 'n')
), counts AS (
    SELECT match_method, count(verdict) AS n, count(*) FILTER (verdict = 'y') AS k, 1.959964::DOUBLE AS z
    FROM unnest(['exact', 'split', 'workers', 'nominee', 'overall']) AS scopes (match_method)
    LEFT JOIN labelled ON match_method IN (method, 'overall')
    GROUP BY match_method
), spread AS (
    SELECT *, z * sqrt(z * z + 4 * k * (1 - k / nullif(n, 0))) AS margin FROM counts
)
SELECT match_method, n AS n_labelled, k AS n_correct,
       coalesce(round_even(10000 * k / nullif(n, 0), 0) / 10000, 0) AS match_precision,
       if(n = 0, 0, round_even(greatest((2 * k + z * z - margin) / (2 * (n + z * z)), 0), 4)) AS ci_lower,
       if(n = 0, 0, round_even(least((2 * k + z * z + margin) / (2 * (n + z * z)), 1), 4)) AS ci_upper,
       if(max(n) OVER () > 0, 'COMPLETED', 'AUDIT PENDING') AS status
FROM spread
