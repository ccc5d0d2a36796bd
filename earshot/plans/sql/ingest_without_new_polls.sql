WITH runs(run_no, start) AS (
  VALUES (1, TIMESTAMPTZ '2024-07-05 00:00:00+00'), (2, TIMESTAMPTZ '2024-07-10 00:00:00+00'), (3, TIMESTAMPTZ 'infinity')
),
answers AS (
  SELECT * FROM runs JOIN ${rated_responses} ON fetched_at < start
  QUALIFY turn = max(turn) OVER (PARTITION BY run_no, lookup_name)
),
attempts AS (
  SELECT run_no, artist_id, regexp_replace(artist_name, ${outer_white_space}, '', 'g') AS lookup_name
  FROM (SELECT * FROM ${loaded_artists} ANTI JOIN bridge_artist_genres USING (artist_id)), runs
)
SELECT run_no, artist_id, response_id, coalesce(answers.status, 'no_response') AS status,
       coalesce(list_sort(list_distinct(genres)), []) AS genres
FROM attempts LEFT JOIN answers USING (run_no, lookup_name)
QUALIFY run_no <= coalesce(min(run_no) FILTER (answers.status = 'enriched') OVER (PARTITION BY artist_id), 3)
