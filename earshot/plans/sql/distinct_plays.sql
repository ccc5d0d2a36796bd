-- The first stored row of each play, with its time on the UTC wall clock.
SELECT *, timezone('UTC', played_at) AS utc
FROM fact_recently_played
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY play_id) = 1
