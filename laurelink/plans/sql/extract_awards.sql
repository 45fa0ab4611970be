-- The nine contract columns as they read back from CSV.
SELECT year, nullif(title, '') AS title, nullif(published_at, '') AS published_at,
       nullif(updated_at, '') AS updated_at, nullif(category, '') AS category, nullif(nominee, '') AS nominee,
       nullif(artist, '') AS artist, nullif(workers, '') AS workers, if(winner, 'True', 'False') AS winner
FROM award_records
