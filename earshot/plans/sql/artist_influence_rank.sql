WITH RECURSIVE edges AS MATERIALIZED (
  SELECT *, weight / sum(weight) OVER (PARTITION BY artist_id) AS portion FROM ${credit_neighbours}
),
nodes AS MATERIALIZED (
  SELECT artist_id, count(neighbour_id) AS neighbours, count(*) OVER () AS n
  FROM dim_artists LEFT JOIN edges USING (artist_id)
  GROUP BY artist_id
),
flows AS MATERIALIZED (
  SELECT artist_id, neighbour_id, portion FROM edges UNION ALL SELECT artist_id, artist_id, 0 FROM nodes
),
scores AS (
  SELECT 0 AS step, artist_id, 1 / n AS score FROM nodes
  UNION ALL
  SELECT step + 1, neighbour_id, 0.15 / n + 0.85 * (sum(score * portion) + max(unclaimed) / n)
  FROM (
    SELECT *, sum(CASE WHEN neighbours = 0 THEN score ELSE 0 END) OVER () AS unclaimed
    FROM scores JOIN nodes USING (artist_id)
  ) JOIN flows USING (artist_id)
  WHERE step < 20
  GROUP BY step, neighbour_id, n
)
SELECT artist_id, neighbours, score FROM scores JOIN nodes USING (artist_id) WHERE step = 20
