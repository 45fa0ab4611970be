-- The first listing of each track and genre among those that name an artist.
SELECT source_row_index, nullif(track_id, '') AS track_id, nullif(track_genre, '') AS track_genre, artists,
       nullif(album_name, '') AS album_name, nullif(track_name, '') AS track_name, popularity, duration_ms,
       count(*) OVER grain AS copies
FROM track_listings
WHERE regexp_matches(artists, '[^\p{Z}\t-\r\x{85}]')
WINDOW grain AS (PARTITION BY nullif(track_id, ''), nullif(track_genre, ''))
QUALIFY source_row_index = min(source_row_index) OVER grain
