-- Each ordered pair of known artists that share tracks, weighted by their number.
WITH known AS (SELECT * FROM bridge_track_artists SEMI JOIN dim_artists USING (artist_id))
SELECT a.artist_id, b.artist_id AS neighbour_id, count(*) AS weight
FROM known a JOIN known b USING (track_id)
WHERE a.artist_id <> b.artist_id
GROUP BY ALL
