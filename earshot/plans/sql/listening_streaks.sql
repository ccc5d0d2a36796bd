WITH active AS (SELECT DISTINCT listener_id, timezone('UTC', played_at)::DATE AS listen_date FROM fact_recently_played),
runs AS (
  SELECT listener_id, min(listen_date) AS first_date, max(listen_date) AS last_date, count(*) AS n
  FROM (
    SELECT *, listen_date - row_number() OVER (PARTITION BY listener_id ORDER BY listen_date)::INTEGER AS anchor
    FROM active
  )
  GROUP BY listener_id, anchor
)
SELECT listener_id, sum(n)::BIGINT AS active_days, count(*) AS streaks, max(n) AS longest_days,
       first(first_date ORDER BY n DESC, first_date) AS longest_start,
       coalesce(max(n) FILTER (last_date = (SELECT max(listen_date) FROM active)), 0) AS current_days
FROM runs
GROUP BY listener_id
