SELECT hour(timezone('UTC', played_at))::INTEGER AS hour_of_day, count(*) AS play_count
FROM recently_played_tracks
GROUP BY ALL
ORDER BY hour_of_day NULLS LAST
