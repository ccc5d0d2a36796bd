-- The artist dimension after loading the polls.
SELECT * FROM dim_artists
UNION ALL
SELECT * FROM ${polled_artists} ANTI JOIN dim_artists USING (artist_id)
