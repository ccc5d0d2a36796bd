-- The distinct genres that each track reaches through its artists.
SELECT DISTINCT track_id, genre_id, genre_name
FROM bridge_track_artists
JOIN bridge_artist_genres USING (artist_id)
JOIN dim_genres USING (genre_id)
