SELECT timezone('UTC', played_at)::DATE AS listen_date, round(sum(duration_s) / 60, 2) AS total_mins
FROM recently_played_tracks
GROUP BY ALL
ORDER BY listen_date DESC NULLS FIRST
