WITH live AS (
  SELECT artist_id AS live_id, regexp_replace(artist_name, ${outer_white_space}, '', 'g') AS stripped
  FROM dim_artists
  WHERE artist_id <> artist_name
),
matches AS (
  SELECT artist_id, count(live_id) AS candidates, CASE WHEN count(live_id) = 1 THEN min(live_id) END AS target_id
  FROM dim_artists LEFT JOIN live ON stripped = artist_name
  WHERE artist_id = artist_name
  GROUP BY artist_id
)
SELECT artist_id, candidates,
       CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'merged' ELSE 'ambiguous' END AS status, target_id,
       (SELECT count(*) FROM bridge_track_artists own
        WHERE own.artist_id = m.artist_id AND m.candidates = 1
          AND track_id NOT IN (SELECT track_id FROM bridge_track_artists WHERE artist_id = m.target_id)
       ) AS tracks_moved,
       (SELECT count(*) FROM bridge_artist_genres own
        WHERE own.artist_id = m.artist_id AND m.candidates = 1
          AND genre_id NOT IN (SELECT genre_id FROM bridge_artist_genres WHERE artist_id = m.target_id)
       ) AS genres_moved
FROM matches m
