SELECT listener_id, timezone('UTC', played_at)::DATE AS listen_date, count(*) AS plays,
       round(sum(duration_s) / 60, 2) AS total_mins
FROM recently_played_tracks
GROUP BY ALL
