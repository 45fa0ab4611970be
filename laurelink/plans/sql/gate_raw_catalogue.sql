-- The checks of the raw catalogue. A null mark is a row that the check skips.
WITH checks (check_id, severity, required_pct) AS (
    VALUES ('S1', 'critical', 100), ('S2', 'critical', 99.9), ('S3', 'critical', 100), ('S4', 'warning', 99),
           ('S5_danceability', 'critical', 100), ('S5_energy', 'critical', 100), ('S5_valence', 'critical', 100),
           ('S6', 'critical', 99.9)
), listings AS (
    SELECT coalesce(track_id, '') <> '' AS S1, coalesce(artists, '') <> '' AS S2,
           popularity BETWEEN 0 AND 100 AS S3, duration_ms BETWEEN 1 AND 600000 AS S4,
           if(danceability::VARCHAR LIKE '%nan', NULL, danceability BETWEEN 0 AND 1) AS S5_danceability,
           if(energy::VARCHAR LIKE '%nan', NULL, energy BETWEEN 0 AND 1) AS S5_energy,
           if(valence::VARCHAR LIKE '%nan', NULL, valence BETWEEN 0 AND 1) AS S5_valence,
           coalesce(track_genre, '') <> '' AS S6
    FROM track_listings
), marks AS (
    SELECT * FROM listings UNPIVOT INCLUDE NULLS (good FOR check_id IN (COLUMNS(*)))
), counts AS (
    SELECT check_id, severity, required_pct, count(marks.check_id) AS element_count,
           count(marks.check_id) - count(good) AS missing_count, count(*) FILTER (NOT good) AS unexpected_count,
           count(good) AS judged
    FROM checks LEFT JOIN marks USING (check_id)
    GROUP BY ALL
)
SELECT check_id, severity, element_count, missing_count, unexpected_count,
       100 * unexpected_count / nullif(judged, 0) AS unexpected_pct,
       100 * (judged - unexpected_count) >= required_pct * judged AS success
FROM counts
UNION ALL
SELECT 'S7', 'critical', NULL, NULL, NULL, NULL, list_sort(list(column_name)) = list_sort([
    'source_row_index', 'track_id', 'artists', 'album_name', 'track_name', 'popularity', 'duration_ms', 'explicit',
    'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness', 'acousticness', 'instrumentalness',
    'liveness', 'valence', 'tempo', 'time_signature', 'track_genre'])
FROM (DESCRIBE track_listings)
