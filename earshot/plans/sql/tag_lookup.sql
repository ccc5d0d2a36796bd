SELECT lookup_name, artists, response_id, body, fetch_error
FROM (SELECT lookup_name, count(*) AS artists FROM ${artists_missing_genres} GROUP BY ALL)
LEFT JOIN tag_responses USING (lookup_name)
QUALIFY row_number() OVER (PARTITION BY lookup_name ORDER BY fetched_at DESC, response_id DESC) = 1
