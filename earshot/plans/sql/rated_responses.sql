-- Each parsed tag response with its fetch time and its turn among those for its name.
SELECT *, row_number() OVER (PARTITION BY lookup_name ORDER BY fetched_at, response_id) AS turn
FROM ${parse_tag_responses}
JOIN (SELECT DISTINCT response_id, fetched_at FROM tag_responses) USING (response_id)
