-- Every category with its clean label and the family of the first rule that matches it.
WITH spaced AS (
    SELECT category, count(*) AS award_rows,
           regexp_replace(regexp_replace(category, '\([^)]*\)', ' ', 'g'), '[\p{Z}\t-\r\x{85}]+', ' ', 'g') AS text,
           '(?i)(^|[^\pL\pN_])non ?-? ?classical($|[^\pL\pN_])' AS variant, '\1Non-Classical\2' AS canonical
    FROM award_records
    GROUP BY category
), reworded AS (
    -- Twice, because a match takes along the character that the next one would start with.
    SELECT *, trim(trim(trim(
        regexp_replace(regexp_replace(text, variant, canonical, 'g'), variant, canonical, 'g')
    ), ',;')) AS label
    FROM spaced
), cleaned AS (
    SELECT category, award_rows,
           CASE WHEN NOT regexp_matches(label, '(?i)producer of the year') THEN nullif(label, '')
                WHEN regexp_matches(label, '(?i)(^|[^\pL\pN_])classical($|[^\pL\pN_])')
                     AND NOT contains(label, 'Non-Classical') THEN 'Producer Of The Year, Classical'
                ELSE 'Producer Of The Year, Non-Classical'
           END AS category_clean
    FROM reworded
), classified AS (
    SELECT category, category_clean, coalesce(first(family ORDER BY pass_no, rule_no), 'Other') AS category_family,
           award_rows
    FROM cleaned LEFT JOIN category_rules ON regexp_matches(category_clean, '(?i)' || pattern)
    GROUP BY category, category_clean, award_rows
)
SELECT * FROM classified
