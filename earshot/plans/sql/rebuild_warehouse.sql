WITH old_credits AS MATERIALIZED ${migrated_credits},
old_plays AS MATERIALIZED ${migrated_plays},
artists AS (
  SELECT DISTINCT artist_id, artist_id AS artist_name FROM old_credits
  UNION ALL
  SELECT * FROM ${polled_artists} ANTI JOIN old_credits USING (artist_id)
),
credits AS (SELECT * FROM old_credits UNION SELECT track_id, artist_id FROM ${poll_credits}),
plays AS (
  SELECT * FROM old_plays
  UNION ALL
  SELECT * FROM ${polled_plays} ANTI JOIN old_plays USING (listener_id, played_at)
)
SELECT genre_name, count(DISTINCT artist_id) AS artists, count(DISTINCT track_id) AS tracks,
       count(DISTINCT (listener_id, played_at)) FILTER (played_at IS NOT NULL) AS plays,
       count(DISTINCT listener_id) AS listeners
FROM artists
JOIN ${genres_by_name} ON lookup_name = regexp_replace(artist_name, ${outer_white_space}, '', 'g')
LEFT JOIN credits USING (artist_id)
LEFT JOIN plays USING (track_id)
GROUP BY genre_name
