-- The most frequent value of each award column.
WITH profiled AS (
    SELECT unnest(['year', 'title', 'published_at', 'updated_at', 'category', 'nominee', 'artist', 'workers',
                   'img', 'winner']) AS column_name
), counts AS (
    SELECT column_name, text, count(*) AS uses
    FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (source_row_number, loaded_at))::VARCHAR FROM award_records)
          ON COLUMNS(*) INTO NAME column_name VALUE text)
    GROUP BY ALL
)
SELECT column_name, count(text) AS distinct_count, first(text ORDER BY uses DESC, text) AS top_value,
       coalesce(max(uses), 0) AS top_value_rows
FROM profiled LEFT JOIN counts USING (column_name)
GROUP BY column_name
