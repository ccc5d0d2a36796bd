-- The track dimension after loading the polls.
SELECT * FROM dim_tracks
UNION ALL
SELECT * FROM ${polled_tracks} ANTI JOIN dim_tracks USING (track_id)
