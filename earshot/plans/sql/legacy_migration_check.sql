SELECT id, listener_id, list_filter([
  CASE WHEN track_id IS NULL THEN 'null_track_id' END,
  CASE WHEN track_name IS NULL THEN 'null_track_name' END,
  CASE WHEN artist IS NULL THEN 'null_artist' END,
  CASE WHEN played_at IS NULL THEN 'null_played_at' END,
  CASE WHEN length(track_id) > 50 THEN 'long_track_id' END,
  CASE WHEN list_max([length(p) FOR p IN pieces]) > 50 THEN 'long_artist' END,
  CASE WHEN duration_s::BIGINT * 1000 NOT BETWEEN -2147483648 AND 2147483647 THEN 'duration_overflow' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM ${split_legacy_rows}
WHERE len(reasons) > 0
