WITH plays AS (
  SELECT *, year(utc)::INTEGER AS listen_year FROM ${distinct_plays} LEFT JOIN dim_tracks USING (track_id)
),
facets (listener_id, listen_year, facet, choice) AS (
  SELECT listener_id, listen_year, 'track', track_id FROM plays
  UNION ALL SELECT listener_id, listen_year, 'album', album_name FROM plays
  UNION ALL SELECT listener_id, listen_year, 'hour', strftime(utc, '%H') FROM plays
  UNION ALL SELECT listener_id, listen_year, 'artist', artist_id FROM plays JOIN bridge_track_artists USING (track_id)
  UNION ALL SELECT listener_id, listen_year, 'genre', genre_name FROM plays JOIN ${track_genres} USING (track_id)
),
favourites AS (
  SELECT listener_id, listen_year, count(*) FILTER (facet = 'artist') AS artists,
         first(choice ORDER BY n DESC, choice) FILTER (facet = 'track') AS top_track_id,
         first(choice ORDER BY n DESC, choice) FILTER (facet = 'album') AS top_album,
         first(choice ORDER BY n DESC, choice) FILTER (facet = 'genre') AS top_genre,
         first(choice ORDER BY n DESC, choice) FILTER (facet = 'hour')::INTEGER AS peak_hour
  FROM (SELECT *, count(*) AS n FROM facets WHERE choice IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
totals AS (
  SELECT listener_id, listen_year, count(*) AS plays, sum(duration_ms)::BIGINT AS total_ms,
         count(DISTINCT utc::DATE) AS active_days, count(DISTINCT track_id) AS tracks
  FROM plays
  GROUP BY ALL
)
SELECT * FROM totals JOIN favourites USING (listener_id, listen_year)
