-- One row per artist of each item of the accepted polls.
SELECT poll_id, fetched_at, item_no, track_id, generate_subscripts(artist_ids, 1) AS credit_no,
       unnest(artist_ids) AS artist_id, unnest(artist_names) AS artist_name
FROM ${poll_items}
