WITH links AS (
  SELECT artist_id, 'id ' || genre_id AS genre FROM bridge_artist_genres
  UNION ALL
  SELECT artist_id, coalesce('id ' || genre_id, 'new ' || genre_name)
  FROM ${links_added_after_load} LEFT JOIN dim_genres USING (genre_name)
)
SELECT listener_id, played_at, track_id,
       count(DISTINCT artist_id) AS artist_count, count(DISTINCT genre) AS genre_count
FROM ${inserted_plays}
LEFT JOIN ${loaded_credits} USING (track_id)
LEFT JOIN links USING (artist_id)
GROUP BY ALL
