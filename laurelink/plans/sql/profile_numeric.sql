-- Summary statistics of the catalogue's numeric columns.
WITH profiled AS (
    SELECT unnest(['popularity', 'duration_ms', 'danceability', 'energy', 'valence', 'acousticness', 'speechiness',
                   'liveness', 'loudness', 'tempo', 'key', 'mode', 'time_signature']) AS column_name
), numbers AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (track_id, artists, album_name, track_name, track_genre))::DOUBLE
             FROM track_listings)
    ON COLUMNS(*) INTO NAME column_name VALUE number
)
SELECT column_name, count(number) AS n_values, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, median(number) AS median_value, stddev_samp(number) AS stddev_value
FROM profiled LEFT JOIN (SELECT * FROM numbers WHERE number::VARCHAR NOT LIKE '%nan') USING (column_name)
GROUP BY column_name
