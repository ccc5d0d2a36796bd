WITH twins AS (SELECT artist_id, target_id FROM ${reconcile_artist_ids} WHERE status = 'merged'),
artists AS (SELECT * FROM dim_artists ANTI JOIN twins USING (artist_id)),
credits AS (
  SELECT DISTINCT track_id, coalesce(target_id, artist_id) AS artist_id
  FROM bridge_track_artists LEFT JOIN twins USING (artist_id)
),
artist_genres AS (
  SELECT DISTINCT coalesce(target_id, artist_id) AS artist_id, genre_id
  FROM bridge_artist_genres LEFT JOIN twins USING (artist_id)
),
-- The single repairs are reused on the merged tables, which take the stored tables' names for that.
relinked AS (WITH bridge_artist_genres AS (FROM artist_genres) FROM ${merge_genre_spellings}),
recordings AS (WITH dim_artists AS (FROM artists), bridge_track_artists AS (FROM credits) FROM ${duplicate_recordings}),
kept AS (SELECT track_id, coalesce(recording_id, track_id) AS kept_id FROM dim_tracks LEFT JOIN recordings USING (track_id)),
played AS (SELECT kept_id, count(*) AS plays FROM ${distinct_plays} JOIN kept USING (track_id) GROUP BY kept_id),
linked AS (
  SELECT kept_id, list_sort(list_distinct(list(artist_id))) AS artist_ids,
         list_sort(list_distinct(list(genre_name))) AS genre_names
  FROM kept LEFT JOIN credits USING (track_id) LEFT JOIN relinked USING (artist_id)
  GROUP BY kept_id
)
SELECT kept_id AS track_id, merged_tracks, coalesce(plays, 0) AS plays, artist_ids, genre_names
FROM (SELECT kept_id, count(*) AS merged_tracks FROM kept GROUP BY kept_id)
JOIN linked USING (kept_id)
LEFT JOIN played USING (kept_id)
