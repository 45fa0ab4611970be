-- The five loads that started last, with the row counts that their log rows hold.
WITH latest AS (
    SELECT *, row_number() OVER (ORDER BY started_at DESC, batch_id DESC)::INT AS recency,
           if(json_valid(target_rows_after), target_rows_after, '{}') AS counts
    FROM batch_log
    QUALIFY recency <= 5
), counted AS (
    SELECT *, list_transform(
        ['$.fact_track_artist', '$.fact_award', '$.bridge_award_artist'],
        lambda path: if(json_type(counts, path) LIKE '%BIGINT', try_cast(json_extract(counts, path) AS BIGINT), 0)
    ) AS sizes
    FROM latest
)
SELECT recency, batch_id, dag_id, run_id, status, started_at,
       sizes[1] AS track_rows, sizes[2] AS award_rows, sizes[3] AS bridge_rows
FROM counted
