WITH marked AS (
  SELECT *, coalesce(utc > lag(utc) OVER (PARTITION BY listener_id ORDER BY utc) + INTERVAL 30 MINUTES, true) AS opens
  FROM ${distinct_plays}
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY listener_id ORDER BY utc) AS session_no FROM marked
)
SELECT listener_id, session_no, min(played_at) AS first_played_at, max(played_at) AS last_played_at,
       count(*) AS plays, count(DISTINCT track_id) AS tracks, sum(duration_ms)::BIGINT AS total_ms
FROM numbered LEFT JOIN dim_tracks USING (track_id)
GROUP BY ALL
