WITH gaps AS (
  SELECT track_id, (epoch_us(lead(utc) OVER (PARTITION BY listener_id ORDER BY utc)) - epoch_us(utc)) // 1000 AS gap_ms
  FROM ${distinct_plays}
)
SELECT track_id, count(*) AS plays, count(*) FILTER (heard < duration_ms / 2) AS skips,
       sum(heard)::BIGINT AS heard_ms, skips / plays AS skip_rate, heard_ms / sum(duration_ms) AS heard_share
FROM (SELECT *, least(gap_ms, duration_ms) AS heard FROM gaps JOIN dim_tracks USING (track_id))
WHERE duration_ms > 0
GROUP BY track_id
