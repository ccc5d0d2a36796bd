SELECT play_id AS id, listener_id, track_id, track_name, artist, album_name AS album,
       trunc(duration_ms / 1000)::INTEGER AS duration_s, played_at
FROM fact_recently_played
LEFT JOIN dim_tracks USING (track_id)
LEFT JOIN (
  SELECT track_id, string_agg(DISTINCT artist_name, ', ' ORDER BY artist_name) AS artist
  FROM bridge_track_artists JOIN dim_artists USING (artist_id)
  GROUP BY track_id
) USING (track_id)
