-- The plays of a migration into an empty star, described from it. Their generated ids are left out.
SELECT *
FROM ${migrated_plays}
JOIN ${migrated_tracks} USING (track_id)
JOIN (
  SELECT track_id, list(artist_id ORDER BY artist_id) AS artist_ids FROM ${migrated_credits} GROUP BY track_id
) USING (track_id)
