SELECT listener_id, max(seen_at) AS last_seen, count(*) FILTER (origin = 'fact') AS fact_rows,
       count(*) FILTER (origin = 'legacy') AS legacy_rows, count(*) FILTER (origin = 'poll') AS poll_rows
FROM (
  SELECT listener_id, played_at AS seen_at, 'fact' AS origin FROM fact_recently_played
  UNION ALL SELECT listener_id, played_at, 'legacy' FROM recently_played_tracks
  UNION ALL SELECT listener_id, fetched_at, 'poll' FROM history_polls
)
GROUP BY listener_id
QUALIFY epoch_us(max(last_seen) OVER ()) - epoch_us(last_seen) > 90 * 86400000000
