SELECT listener_id, timezone('UTC', played_at)::DATE AS listen_date, count(*) AS plays,
       sum(duration_ms)::BIGINT AS total_ms, count(*) FILTER (added) AS added_plays
FROM (
  SELECT listener_id, played_at, track_id, false AS added FROM ${distinct_plays}
  UNION ALL
  SELECT listener_id, played_at, track_id, true FROM ${inserted_plays}
)
LEFT JOIN ${loaded_tracks} USING (track_id)
GROUP BY ALL
