WITH fans AS (
  SELECT listener_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS n
  FROM ${distinct_plays} JOIN bridge_track_artists USING (track_id)
  GROUP BY listener_id, artist_id
  HAVING count(*) >= 3
),
pairs AS (
  SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_fans,
         round(count(*) / sqrt(a.n * b.n), 6) AS similarity
  FROM fans a JOIN fans b USING (listener_id)
  WHERE a.artist_id <> b.artist_id
  GROUP BY a.artist_id, b.artist_id, a.n, b.n
  HAVING count(*) >= 2
)
SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id)::INTEGER AS rank_no,
       similar_artist_id, shared_fans, similarity
FROM pairs
QUALIFY rank_no <= 5
