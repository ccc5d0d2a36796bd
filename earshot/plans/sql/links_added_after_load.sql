-- The genres that enrichment gives to artists, once the polls are loaded.
SELECT artist_id, genre_name
FROM (SELECT * FROM ${loaded_artists} ANTI JOIN bridge_artist_genres USING (artist_id))
JOIN ${genres_by_name} ON lookup_name = regexp_replace(artist_name, ${outer_white_space}, '', 'g')
