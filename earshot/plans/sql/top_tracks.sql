SELECT * EXCLUDE (track_id)
FROM (SELECT track_id, track_name, artist, count(*) AS play_count FROM recently_played_tracks GROUP BY ALL)
ORDER BY play_count DESC, track_id NULLS LAST, track_name NULLS LAST, artist NULLS LAST
LIMIT 5
