WITH RECURSIVE edges AS MATERIALIZED ${credit_neighbours},
reach AS (
  SELECT artist_id, artist_id AS origin FROM dim_artists
  UNION
  SELECT neighbour_id, origin FROM reach JOIN edges USING (artist_id) WHERE origin < neighbour_id
)
SELECT artist_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach
GROUP BY artist_id
