SELECT listen_date, row_number() OVER (PARTITION BY listen_date ORDER BY count(*) DESC, artist_id)::INTEGER AS rank_no,
       artist_id, artist_name, count(*) AS plays
FROM (
  SELECT DISTINCT listener_id, played_at, track_id, timezone('UTC', played_at)::DATE AS listen_date
  FROM fact_recently_played
)
JOIN bridge_track_artists USING (track_id)
JOIN dim_artists USING (artist_id)
GROUP BY listen_date, artist_id, artist_name
QUALIFY rank_no <= 5
