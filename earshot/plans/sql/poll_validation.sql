WITH polls AS ${poll_documents},
items AS (SELECT poll_id, unnest(json_extract(document, '$.items[*]')) AS item FROM polls),
credits AS (SELECT poll_id, unnest(json_extract(item, '$.track.artists[*]')) AS credit FROM items),
fields AS (
  SELECT poll_id, 'time' AS kind, json_extract(item, '$.played_at') AS field FROM items
  UNION ALL SELECT poll_id, 'id', json_extract(item, '$.track.id') FROM items
  UNION ALL SELECT poll_id, 'name', json_extract(item, '$.track.name') FROM items
  UNION ALL SELECT poll_id, 'length', json_extract(item, '$.track.duration_ms') FROM items
  UNION ALL SELECT poll_id, 'id', json_extract(credit, '$.id') FROM credits
  UNION ALL SELECT poll_id, 'name', json_extract(credit, '$.name') FROM credits
),
typed AS (
  SELECT poll_id, kind, coalesce(json_type(field), 'NULL') AS type, json_extract_string(field, '$') AS text
  FROM fields
),
verdicts AS (
  SELECT *, CASE
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY' OR poll_id IN (
      SELECT poll_id FROM items
      WHERE json_type(item, '$.track.album') IS DISTINCT FROM 'OBJECT'
         OR json_type(item, '$.track.artists') IS DISTINCT FROM 'ARRAY'
    ) THEN 'bad_shape'
    WHEN poll_id IN (SELECT poll_id FROM typed WHERE kind <> 'length' AND type = 'NULL') THEN 'null_field'
    WHEN poll_id IN (
      SELECT poll_id FROM typed
      WHERE (kind <> 'length' AND type <> 'VARCHAR')
         OR (kind = 'id' AND length(text) > 50)
         OR (kind = 'length' AND type <> 'NULL' AND (type NOT LIKE '%BIGINT' OR try_cast(text AS INTEGER) IS NULL))
         OR (kind = 'time' AND (
              try_cast(text AS TIMESTAMPTZ) IS NULL
              OR NOT regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)')))
    ) THEN 'bad_value'
    ELSE 'accepted'
  END AS verdict
  FROM polls
)
SELECT poll_id, listener_id, verdict,
       CASE WHEN verdict NOT IN ('bad_json', 'bad_shape')
            THEN json_array_length(document, '$.items')::INTEGER END AS item_count
FROM verdicts
