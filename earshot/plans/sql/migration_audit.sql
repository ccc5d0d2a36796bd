SELECT listener_id, count(*) AS legacy_rows,
       count(*) FILTER (state = 'no_time') AS no_time,
       count(*) FILTER (state = 'missing') AS missing,
       count(*) FILTER (state = 'same_track') AS same_track,
       count(*) FILTER (state = 'other_track') AS other_track,
       min(played_at) FILTER (state = 'missing') AS first_missing,
       max(played_at) FILTER (state = 'missing') AS last_missing
FROM (
  SELECT l.id, listener_id, played_at, CASE
    WHEN played_at IS NULL THEN 'no_time'
    WHEN count(f.play_id) = 0 THEN 'missing'
    WHEN bool_or(f.track_id IS NOT DISTINCT FROM l.track_id) THEN 'same_track'
    ELSE 'other_track'
  END AS state
  FROM recently_played_tracks l LEFT JOIN fact_recently_played f USING (listener_id, played_at)
  GROUP BY l.id, listener_id, played_at
)
GROUP BY listener_id
