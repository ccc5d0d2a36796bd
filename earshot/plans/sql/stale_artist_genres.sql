WITH held AS (
  SELECT artist_id, regexp_replace(artist_name, ${outer_white_space}, '', 'g') AS lookup_name,
         list(DISTINCT genre_name) AS old_genres
  FROM dim_artists JOIN bridge_artist_genres USING (artist_id) JOIN dim_genres USING (genre_id)
  GROUP BY ALL
),
fresh AS (
  SELECT lookup_name, response_id, list_distinct(genres) AS new_genres
  FROM ${rated_responses}
  WHERE status = 'enriched'
  QUALIFY turn = max(turn) OVER (PARTITION BY lookup_name)
)
SELECT artist_id, response_id,
       list_sort([g FOR g IN new_genres IF NOT list_contains(old_genres, g)]) AS gained,
       list_sort([g FOR g IN old_genres IF NOT list_contains(new_genres, g)]) AS lost,
       len(list_intersect(old_genres, new_genres))::INTEGER AS kept
FROM held JOIN fresh USING (lookup_name)
WHERE list_sort(old_genres) <> list_sort(new_genres)
