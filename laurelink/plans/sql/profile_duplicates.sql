-- How many rows repeat each candidate key.
WITH candidates (candidate, total_rows, distinct_values) AS (
    SELECT 'track_id', count(*), count(DISTINCT [track_id]) FROM track_listings
    UNION ALL
    SELECT 'track_and_genre', count(*), count(DISTINCT [track_id, track_genre]) FROM track_listings
    UNION ALL
    SELECT 'whole_listing', (SELECT count(*) FROM track_listings), count(*)
    FROM (SELECT DISTINCT * EXCLUDE (source_row_index) FROM track_listings)
    UNION ALL
    SELECT 'award_bk', count(*), count(DISTINCT concat(year, '|', category, '|', nominee, '|', artist))
    FROM award_records
)
SELECT *, total_rows - distinct_values AS duplicate_rows FROM candidates
