-- The first polled version of each artist.
SELECT artist_id, artist_name
FROM ${poll_credits}
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at, poll_id, item_no, credit_no) = 1
