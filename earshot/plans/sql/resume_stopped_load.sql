SELECT 'dim_artists' AS table_name, * FROM ${polled_artists} ANTI JOIN dim_artists USING (artist_id)
UNION ALL BY NAME
SELECT 'dim_tracks' AS table_name, * FROM ${polled_tracks} ANTI JOIN dim_tracks USING (track_id)
UNION ALL BY NAME
SELECT 'bridge_track_artists' AS table_name, *
FROM ${loaded_credits} ANTI JOIN bridge_track_artists USING (track_id, artist_id)
UNION ALL BY NAME
SELECT 'fact_recently_played' AS table_name, * FROM ${inserted_plays}
