WITH items AS MATERIALIZED ${poll_items}, credits AS MATERIALIZED ${poll_credits}
SELECT DISTINCT 'artists' AS relation_name, artist_id, artist_name FROM credits
UNION ALL BY NAME
SELECT DISTINCT 'tracks' AS relation_name, track_id, track_name, album_name, duration_ms FROM items
UNION ALL BY NAME
SELECT DISTINCT 'track_artist_links' AS relation_name, track_id, artist_id FROM credits
UNION ALL BY NAME
SELECT 'plays' AS relation_name, listener_id, played_at, track_id FROM items
