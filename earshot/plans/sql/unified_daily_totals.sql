SELECT timezone('UTC', played_at)::DATE AS listen_date,
       count(*) FILTER (origin = 'star') AS star_plays, count(*) FILTER (origin = 'legacy') AS legacy_plays,
       count(DISTINCT listener_id) AS listeners, round(sum(duration_s) / 60, 2) AS total_mins
FROM (
  SELECT *
  FROM (
    SELECT 'star' AS origin, * FROM ${star_flat_view}
    UNION ALL BY NAME
    SELECT 'legacy' AS origin, * FROM recently_played_tracks WHERE played_at IS NOT NULL
  )
  QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY origin = 'legacy', id) = 1
)
GROUP BY 1
