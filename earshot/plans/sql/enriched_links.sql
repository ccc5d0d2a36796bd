-- The artist-genre bridge after enrichment. The generated genre ids are left out.
SELECT artist_id, genre_name, false AS is_new FROM bridge_artist_genres JOIN dim_genres USING (genre_id)
UNION ALL
SELECT artist_id, genre_name, true FROM ${artists_missing_genres} JOIN ${genres_by_name} USING (lookup_name)
