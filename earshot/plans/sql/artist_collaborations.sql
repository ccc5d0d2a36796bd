WITH named AS (
  SELECT track_id, artist_id, regexp_replace(artist_name, ${outer_white_space}, '', 'g') AS stripped
  FROM bridge_track_artists JOIN dim_artists USING (artist_id)
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT track_id) AS shared_tracks,
       count(play_id) AS plays
FROM named a JOIN named b USING (track_id) LEFT JOIN ${distinct_plays} USING (track_id)
WHERE a.artist_id < b.artist_id AND a.stripped <> b.stripped
GROUP BY ALL
