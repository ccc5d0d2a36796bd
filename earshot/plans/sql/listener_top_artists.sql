SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_id)::INTEGER AS rank_no,
       artist_id, artist_name, count(*) AS plays, count(*) / max(all_plays) AS play_share
FROM (SELECT *, count(*) OVER (PARTITION BY listener_id) AS all_plays FROM ${distinct_plays})
JOIN bridge_track_artists USING (track_id)
JOIN dim_artists USING (artist_id)
GROUP BY listener_id, artist_id, artist_name
QUALIFY rank_no <= 5
