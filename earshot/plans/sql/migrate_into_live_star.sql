WITH credits AS MATERIALIZED ${migrated_credits},
counts (table_name, rows_offered, rows_skipped, rows_before) AS (
  SELECT 'dim_tracks', count(*), count(s.track_id), (SELECT count(*) FROM dim_tracks)
  FROM ${migrated_tracks} LEFT JOIN dim_tracks s USING (track_id)
  UNION ALL
  SELECT 'dim_artists', count(*), count(s.artist_id), (SELECT count(*) FROM dim_artists)
  FROM (SELECT DISTINCT artist_id FROM credits) LEFT JOIN dim_artists s USING (artist_id)
  UNION ALL
  SELECT 'bridge_track_artists', count(*), count(s.track_id), (SELECT count(*) FROM bridge_track_artists)
  FROM credits LEFT JOIN bridge_track_artists s USING (track_id, artist_id)
  UNION ALL
  SELECT 'fact_recently_played', count(*), count(s.play_id), (SELECT count(*) FROM fact_recently_played)
  FROM ${migrated_plays} LEFT JOIN ${distinct_plays} s USING (listener_id, played_at)
)
SELECT table_name, rows_offered, rows_skipped, rows_offered - rows_skipped AS rows_inserted,
       rows_before + rows_offered - rows_skipped AS rows_after
FROM counts
