WITH items AS MATERIALIZED ${poll_items},
claims (poll_id, fetched_at, field_name, entity_id, polled_value, stored_value) AS (
  SELECT poll_id, fetched_at, 'track_name', track_id, i.track_name, t.track_name
  FROM items i JOIN dim_tracks t USING (track_id)
  UNION ALL
  SELECT poll_id, fetched_at, 'album_name', track_id, i.album_name, t.album_name
  FROM items i JOIN dim_tracks t USING (track_id)
  UNION ALL
  SELECT poll_id, fetched_at, 'duration_ms', track_id, i.duration_ms::VARCHAR, t.duration_ms::VARCHAR
  FROM items i JOIN dim_tracks t USING (track_id)
  UNION ALL
  SELECT poll_id, fetched_at, 'artist_name', artist_id, c.artist_name, a.artist_name
  FROM ${poll_credits} c JOIN dim_artists a USING (artist_id)
)
SELECT field_name, entity_id, polled_value, stored_value, count(DISTINCT poll_id) AS polls,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM claims
WHERE polled_value IS DISTINCT FROM stored_value
GROUP BY ALL
