-- The first polled version of each track.
SELECT track_id, track_name, album_name, duration_ms
FROM ${poll_items}
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at, poll_id, item_no) = 1
