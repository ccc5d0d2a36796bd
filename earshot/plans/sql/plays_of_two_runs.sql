-- What each of two loads makes of its plays, when the first takes the polls of the first week and the second all.
WITH offered AS (
  SELECT DISTINCT run_no, listener_id, played_at
  FROM ${poll_items}, (VALUES (1), (2)) runs(run_no)
  WHERE run_no = 2 OR fetched_at < TIMESTAMPTZ '2024-07-08 00:00:00+00'
),
known AS (
  SELECT run_no, listener_id, played_at FROM fact_recently_played, (VALUES (1), (2)) runs(run_no)
  UNION
  SELECT 2, listener_id, played_at FROM offered WHERE run_no = 1
),
newest AS (SELECT run_no, listener_id, max(played_at) AS newest FROM known GROUP BY ALL),
written AS (SELECT listener_id, played_at, track_id FROM ${distinct_plays} UNION ALL SELECT * FROM ${inserted_plays})
SELECT run_no, listener_id, played_at, known.run_no IS NULL AS inserted, coalesce(newest > played_at, false) AS behind,
       track_id
FROM offered
LEFT JOIN known USING (run_no, listener_id, played_at)
LEFT JOIN newest USING (run_no, listener_id)
JOIN written USING (listener_id, played_at)
