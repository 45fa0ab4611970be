-- Every year from the first to the last with awards, and how many of its times can be read.
WITH awards AS (
    SELECT year, list_transform([published_at, updated_at], lambda text:
        regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
        AND text[21:] <= '18:00' AND text[:4] <> '0000' AND try_cast(text[:10] AS DATE) IS NOT NULL
    ) AS readable
    FROM award_records
    WHERE year BETWEEN 1958 AND 2100
), years AS (
    SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM awards
)
SELECT year, count(readable) AS award_rows, count(readable) = 0 AS is_gap,
       count(*) FILTER (readable[1]) AS published_readable, count(*) FILTER (readable[2]) AS updated_readable
FROM years LEFT JOIN awards USING (year)
GROUP BY year
