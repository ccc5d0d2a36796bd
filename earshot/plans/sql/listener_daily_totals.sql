SELECT listener_id, local_time::DATE AS local_date, count(*) AS plays, sum(duration_ms) / 60000 AS total_mins
FROM ${local_plays} LEFT JOIN dim_tracks USING (track_id)
GROUP BY ALL
