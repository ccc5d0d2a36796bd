WITH credits AS MATERIALIZED ${migrated_credits}
SELECT 'dim_tracks' AS table_name, track_id, NULL AS artist_id FROM dim_tracks SEMI JOIN credits USING (track_id)
UNION ALL
SELECT 'dim_artists', NULL, artist_id FROM dim_artists SEMI JOIN credits USING (artist_id)
UNION ALL
SELECT 'bridge_track_artists', track_id, artist_id
FROM bridge_track_artists SEMI JOIN credits USING (track_id, artist_id)
