-- One row per item of the accepted polls.
SELECT poll_id, item_no::INTEGER AS item_no, listener_id, fetched_at,
       json_extract_string(item, '$.played_at')::TIMESTAMPTZ AS played_at,
       json_extract_string(item, '$.track.id') AS track_id,
       json_extract_string(item, '$.track.name') AS track_name,
       json_extract_string(item, '$.track.album.name') AS album_name,
       json_extract_string(item, '$.track.duration_ms')::INTEGER AS duration_ms,
       json_extract_string(item, '$.track.artists[*].id') AS artist_ids,
       json_extract_string(item, '$.track.artists[*].name') AS artist_names
FROM (
  SELECT poll_id, listener_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
  FROM (SELECT *, json_extract(document, '$.items[*]') AS items FROM ${poll_documents})
  WHERE poll_id IN (SELECT poll_id FROM ${poll_validation} WHERE verdict = 'accepted')
)
