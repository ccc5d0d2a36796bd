WITH RECURSIVE songs AS (
  SELECT track_id, duration_ms, lower(regexp_replace(track_name, ${outer_white_space}, '', 'g')) AS title,
         list_sort(list(DISTINCT lower(regexp_replace(artist_name, ${outer_white_space}, '', 'g')))) AS performers
  FROM dim_tracks JOIN bridge_track_artists USING (track_id) JOIN dim_artists USING (artist_id)
  GROUP BY ALL
),
matches AS (
  SELECT a.track_id, b.track_id AS other_id
  FROM songs a JOIN songs b USING (title, performers)
  WHERE abs(a.duration_ms::BIGINT - b.duration_ms) <= 2000
),
reach AS (
  SELECT * FROM matches
  UNION
  SELECT reach.track_id, matches.other_id FROM reach JOIN matches ON matches.track_id = reach.other_id
)
SELECT track_id, min(other_id) AS recording_id, count(*) AS group_size FROM reach GROUP BY track_id HAVING count(*) > 1
