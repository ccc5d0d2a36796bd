-- The plays that loading the polls adds to the stored star.
SELECT * FROM ${polled_plays} ANTI JOIN fact_recently_played USING (listener_id, played_at)
