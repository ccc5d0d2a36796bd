SELECT artist_id, coalesce(turn, 0) AS attempts, coalesce(status, 'no_response') AS last_status,
       CASE WHEN status = 'enriched' THEN fetched_at END AS enriched_at,
       coalesce(list_sort(list_distinct(genres)), []) AS genres
FROM ${artists_missing_genres}
LEFT JOIN ${rated_responses} USING (lookup_name)
QUALIFY row_number() OVER (
  PARTITION BY artist_id ORDER BY CASE WHEN status = 'enriched' THEN turn END NULLS LAST, turn DESC) = 1
