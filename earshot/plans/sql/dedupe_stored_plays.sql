SELECT kept.play_id, listener_id, played_at, kept.track_id, count(*) AS copies,
       bool_or(other.track_id IS DISTINCT FROM kept.track_id) AS conflicting
FROM ${distinct_plays} kept
JOIN fact_recently_played other USING (listener_id, played_at)
GROUP BY ALL
