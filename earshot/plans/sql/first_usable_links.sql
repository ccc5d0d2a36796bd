-- The links that pending artists get from their first usable response. The generated genre ids are left out.
SELECT DISTINCT artist_id, unnest(genres) AS genre_name, response_id
FROM ${artists_missing_genres}
JOIN (
  SELECT * FROM ${rated_responses}
  WHERE status = 'enriched'
  QUALIFY turn = min(turn) OVER (PARTITION BY lookup_name)
) USING (lookup_name)
