-- The track-artist bridge after loading the polls.
SELECT track_id, artist_id FROM bridge_track_artists
UNION
SELECT track_id, artist_id FROM ${poll_credits}
