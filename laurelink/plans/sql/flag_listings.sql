-- Every listing's genre family, duration in minutes and quality flags.
SELECT source_row_index,
       coalesce(family, 'Other') AS genre_family,
       round_even(duration_ms::DOUBLE / 60000 * 100, 0) / 100 AS duration_min,
       coalesce(popularity = 0, false)::INT AS is_zero_popularity,
       coalesce(duration_ms = 0 OR duration_ms > 600000, false)::INT AS is_outlier_duration,
       coalesce(loudness > 0 AND loudness::VARCHAR NOT LIKE '%nan', false)::INT AS is_outlier_loudness,
       coalesce(tempo <= 0, false)::INT AS is_outlier_tempo
FROM track_listings LEFT JOIN genre_families ON genre = track_genre
