WITH steps AS (
  SELECT track_id, utc, lead(track_id) OVER in_order AS next_track_id, lead(utc) OVER in_order AS next_utc
  FROM ${distinct_plays}
  WINDOW in_order AS (PARTITION BY listener_id ORDER BY utc)
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, next_track_id)::INTEGER AS rank_no,
       next_track_id, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS probability
FROM steps
WHERE track_id IS NOT NULL AND next_track_id IS NOT NULL AND next_utc <= utc + INTERVAL 30 MINUTES
GROUP BY track_id, next_track_id
QUALIFY rank_no <= 5
