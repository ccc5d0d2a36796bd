SELECT DISTINCT listener_id, played_at, track_id
FROM ${poll_items}
WHERE played_at BETWEEN fetched_at - INTERVAL 168 HOURS AND fetched_at
