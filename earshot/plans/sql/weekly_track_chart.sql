WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id) AS place
  FROM (
    SELECT date_trunc('week', utc)::DATE AS week_start, track_id, count(*) AS plays
    FROM ${distinct_plays}
    WHERE track_id IS NOT NULL
    GROUP BY ALL
  )
)
SELECT r.week_start, r.place::INTEGER AS rank_no, r.track_id, track_name, r.plays, earlier.place AS previous_rank,
       count(*) OVER (PARTITION BY r.track_id ORDER BY r.week_start) AS weeks_on_chart
FROM ranked r
LEFT JOIN ranked earlier ON earlier.track_id = r.track_id AND earlier.week_start = r.week_start - 7
LEFT JOIN dim_tracks t ON t.track_id = r.track_id
WHERE r.place <= 5
