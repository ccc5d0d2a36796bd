WITH links AS (
  SELECT artist_id, genre_name, count(*) OVER (PARTITION BY genre_id) AS n,
         count(DISTINCT artist_id) OVER () AS everyone
  FROM (SELECT DISTINCT * FROM bridge_artist_genres) JOIN dim_genres USING (genre_id)
)
SELECT a.genre_name, b.genre_name AS other_genre_name, count(*) AS artists,
       count(*) / a.n AS confidence, confidence * a.everyone / b.n AS lift
FROM links a JOIN links b USING (artist_id)
WHERE a.genre_name <> b.genre_name
GROUP BY a.genre_name, b.genre_name, a.n, b.n, a.everyone
HAVING count(*) >= 2
