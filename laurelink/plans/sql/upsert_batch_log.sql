-- The log after the last successful attempt of each batch has replaced or added its row.
WITH winners AS (
    SELECT * EXCLUDE (attempt_id)
    FROM load_attempts
    WHERE status = 'success'
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY finished_at DESC, attempt_id DESC) = 1
)
SELECT *, if(batch_id IN (SELECT batch_id FROM batch_log), 'updated', 'inserted') AS outcome FROM winners
UNION ALL
SELECT *, 'kept' FROM batch_log WHERE batch_id NOT IN (SELECT batch_id FROM winners)
