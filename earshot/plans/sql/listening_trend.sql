WITH heard AS (
  SELECT listener_id, utc::DATE AS listen_date, sum(duration_ms) AS ms
  FROM ${distinct_plays} LEFT JOIN dim_tracks USING (track_id)
  GROUP BY ALL
),
calendar AS (
  SELECT listener_id, unnest(generate_series(min(listen_date), max(listen_date), INTERVAL 1 DAY))::DATE AS listen_date
  FROM heard
  GROUP BY listener_id
)
SELECT listener_id, listen_date, ms / 60000 AS total_mins,
       sum(ms) OVER one_week / 60000 / count(*) OVER one_week AS avg_7d,
       sum(ms) OVER four_weeks / 60000 / count(*) OVER four_weeks AS avg_28d
FROM (SELECT * REPLACE (coalesce(ms, 0) AS ms) FROM calendar LEFT JOIN heard USING (listener_id, listen_date))
WINDOW one_week AS (PARTITION BY listener_id ORDER BY listen_date ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY listener_id ORDER BY listen_date ROWS 27 PRECEDING)
