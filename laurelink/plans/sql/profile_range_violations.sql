-- The listings outside each plausible range.
SELECT * FROM (
    UNPIVOT (
        SELECT count(*) FILTER (popularity < 0) AS popularity_negative,
               count(*) FILTER (popularity > 100) AS popularity_over_100,
               count(*) FILTER (duration_ms <= 0) AS duration_not_positive,
               count(*) FILTER (duration_ms > 600000) AS duration_over_10_min,
               count(*) FILTER (duration_ms > 3600000) AS duration_over_1_hour,
               count(*) FILTER (loudness > 0 AND loudness::VARCHAR NOT LIKE '%nan') AS loudness_positive,
               count(*) FILTER (loudness < -60) AS loudness_under_60,
               count(*) FILTER (tempo <= 0) AS tempo_not_positive,
               count(*) FILTER (time_signature = 0) AS time_signature_zero,
               count(*) - count(*) FILTER (energy BETWEEN 0 AND 1 AND energy::VARCHAR NOT LIKE '%nan') AS energy_not_in_range
        FROM track_listings
    ) ON COLUMNS(*) INTO NAME check_name VALUE rows_failing
)
