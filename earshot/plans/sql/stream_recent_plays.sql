SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC)::INTEGER AS recency,
       played_at, track_id
FROM ${polled_plays}
QUALIFY recency <= 50
