-- The first polled version of each play.
SELECT listener_id, played_at, track_id
FROM ${poll_items}
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY fetched_at, poll_id, item_no) = 1
