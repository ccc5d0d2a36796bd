SELECT artist_id, artist_name, regexp_replace(artist_name, ${outer_white_space}, '', 'g') AS lookup_name
FROM dim_artists
ANTI JOIN bridge_artist_genres USING (artist_id)
