SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC)::INTEGER AS recency,
       played_at, track_id, track_name
FROM ${distinct_plays} LEFT JOIN dim_tracks USING (track_id)
QUALIFY recency <= 50
