-- The distinct genres that a lookup of each name gives.
SELECT DISTINCT lookup_name, unnest(genres) AS genre_name FROM ${latest_responses}
