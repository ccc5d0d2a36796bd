SELECT listener_id, month_start, count(*) AS artists, count(*) FILTER (heard_before IS NULL) AS new_artists,
       count(*) FILTER (heard_before IS NULL AND heard_next = month_start + INTERVAL 1 MONTH) AS kept_artists
FROM (
  SELECT *, lag(month_start) OVER in_order AS heard_before, lead(month_start) OVER in_order AS heard_next
  FROM (
    SELECT DISTINCT listener_id, artist_id, date_trunc('month', timezone('UTC', played_at))::DATE AS month_start
    FROM fact_recently_played JOIN bridge_track_artists USING (track_id)
  )
  WINDOW in_order AS (PARTITION BY listener_id, artist_id ORDER BY month_start)
)
GROUP BY ALL
