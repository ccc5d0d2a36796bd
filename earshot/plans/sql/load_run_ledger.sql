WITH runs AS (
  SELECT DISTINCT poll_id, to_timestamp(floor(epoch(fetched_at) / 21600) * 21600) AS run_start FROM history_polls
),
items AS MATERIALIZED (SELECT * FROM ${poll_items} JOIN runs USING (poll_id)),
plays AS (
  SELECT played_at, min(run_start) AS first_run
  FROM items ANTI JOIN fact_recently_played USING (listener_id, played_at)
  GROUP BY listener_id, played_at
),
tracks AS (SELECT min(run_start) AS first_run FROM items ANTI JOIN dim_tracks USING (track_id) GROUP BY track_id),
artists AS (
  SELECT min(run_start) AS first_run
  FROM (SELECT run_start, unnest(artist_ids) AS artist_id FROM items) ANTI JOIN dim_artists USING (artist_id)
  GROUP BY artist_id
)
SELECT run_start, count(*) AS polls, count(*) FILTER (verdict <> 'accepted') AS rejected_polls,
       coalesce(sum(item_count) FILTER (verdict = 'accepted'), 0)::BIGINT AS item_count,
       (SELECT count(*) FROM plays WHERE first_run = run_start) AS new_plays,
       (SELECT count(*) FROM tracks WHERE first_run = run_start) AS new_tracks,
       (SELECT count(*) FROM artists WHERE first_run = run_start) AS new_artists,
       (SELECT count(*) FROM plays
        WHERE first_run = run_start AND played_at < first_run - INTERVAL 24 HOURS) AS late_plays
FROM ${poll_validation} JOIN runs USING (poll_id)
GROUP BY run_start
