-- The checks of the raw award extract. A null mark is a row that the check skips.
WITH checks (check_id, severity, required_pct) AS (
    VALUES ('G1_null', 'critical', 100), ('G1_range', 'critical', 100), ('G2', 'critical', 100),
           ('G3', 'critical', 100), ('G4', 'warning', 99.5), ('G5', 'warning', 60)
), awards AS (
    SELECT year IS NOT NULL AS G1_null, year BETWEEN 1958 AND year(make_timestamp(epoch_us(now()))) AS G1_range,
           coalesce(category, '') <> '' AS G2, winner IN (true, false) AS G3,
           coalesce(nominee, '') <> '' AS G4, coalesce(artist, '') <> '' AS G5
    FROM award_records
), marks AS (
    SELECT * FROM awards UNPIVOT INCLUDE NULLS (good FOR check_id IN (COLUMNS(*)))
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
