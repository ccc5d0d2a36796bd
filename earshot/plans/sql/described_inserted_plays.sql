-- The plays that a load inserts, described from the loaded star. Their generated ids are left out.
SELECT listener_id, played_at, track_id, track_name, album_name, duration_ms,
       coalesce(artist_names, []) AS artist_names
FROM ${inserted_plays}
JOIN ${loaded_tracks} USING (track_id)
LEFT JOIN (
  SELECT track_id, list(artist_name ORDER BY artist_id) AS artist_names
  FROM ${loaded_credits} JOIN ${loaded_artists} USING (artist_id)
  GROUP BY track_id
) USING (track_id)
