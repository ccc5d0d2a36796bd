-- The rows that a load in append mode adds. Their generated ids are left out.
SELECT listener_id, played_at, track_id FROM ${poll_items}
