SELECT genre_name, count(*) AS plays
FROM ${distinct_plays} JOIN ${track_genres} USING (track_id)
GROUP BY ALL
ORDER BY plays DESC, genre_name
LIMIT 5
