-- The eight largest and the eight smallest genres.
WITH ranked AS (
    SELECT track_genre, row_number() OVER (ORDER BY count(*) DESC, track_genre) AS size_rank, count(*) AS listings,
           count(*) OVER () AS n_genres, min(count(*)) OVER () AS min_listings,
           max(count(*)) OVER () AS max_listings, avg(count(*)) OVER () AS mean_listings
    FROM track_listings
    WHERE track_genre IS NOT NULL
    GROUP BY track_genre
)
SELECT 'largest' AS side, * FROM ranked WHERE size_rank <= 8
UNION ALL
SELECT 'smallest', * FROM ranked WHERE size_rank > n_genres - 8
