SELECT artist_id, artist_name, count(*) AS plays
FROM ${distinct_plays} JOIN bridge_track_artists USING (track_id) JOIN dim_artists USING (artist_id)
GROUP BY ALL
ORDER BY plays DESC, artist_id
LIMIT 5
