-- Each poll once, with its body as JSON if it is valid.
SELECT poll_id, listener_id, fetched_at, (CASE WHEN json_valid(body) THEN body END)::JSON AS document
FROM (SELECT DISTINCT * FROM history_polls)
