-- The first twenty listings that break each check of the raw catalogue.
WITH offending AS (
    SELECT 'S1' AS check_id, NULL::DOUBLE AS value, * FROM track_listings WHERE nullif(track_id, '') IS NULL
    UNION ALL SELECT 'S2', NULL, * FROM track_listings WHERE nullif(artists, '') IS NULL
    UNION ALL SELECT 'S3', popularity, * FROM track_listings WHERE popularity NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'S4', duration_ms, * FROM track_listings WHERE duration_ms NOT BETWEEN 1 AND 600000
    UNION ALL SELECT 'S5_danceability', danceability, * FROM track_listings WHERE danceability NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'S5_energy', energy, * FROM track_listings WHERE energy NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'S5_valence', valence, * FROM track_listings WHERE valence NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'S6', NULL, * FROM track_listings WHERE nullif(track_genre, '') IS NULL
)
SELECT check_id, row_number() OVER (PARTITION BY check_id ORDER BY source_row_index)::INT AS sample_no,
       source_row_index, nullif(track_id, '') AS track_id, value
FROM offending
WHERE value IS NULL OR value::VARCHAR NOT LIKE '%nan'
QUALIFY sample_no <= 20
