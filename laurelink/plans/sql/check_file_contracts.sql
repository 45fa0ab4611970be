-- What the header of every delivered catalogue file lacks and has in excess.
WITH files AS (
    SELECT file_name, count(*) FILTER (line_no > 0) AS records,
           first(line_text || ',' ORDER BY line_id) FILTER (line_no = 0) AS text
    FROM catalogue_csv
    GROUP BY file_name
), headers AS (
    SELECT *,
           if(regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)+'), list_transform(
               regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           ), []) AS header,
           ['track_id', 'artists', 'album_name', 'track_name', 'popularity', 'duration_ms', 'explicit',
            'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness', 'acousticness',
            'instrumentalness', 'liveness', 'valence', 'tempo', 'time_signature', 'track_genre'] AS required
    FROM files
), indexed AS (
    SELECT *, if(list_contains(header, 'source_row_index'), 'source_row_index', list_filter(
        header, lambda name: regexp_matches(name, '^Unnamed|^[\p{Z}\t-\r\x{85}]*$')
    )[1]) AS index_column
    FROM headers
)
SELECT file_name, list_has_all(header, required) AS accepted,
       list_sort(list_filter(required, lambda name: NOT list_contains(header, name))) AS missing_columns,
       list_sort(list_distinct(list_filter(
           header, lambda name: NOT list_contains(required, name) AND name IS DISTINCT FROM index_column
       ))) AS dropped_columns,
       index_column, records
FROM indexed
