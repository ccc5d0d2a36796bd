WITH polls AS (
  SELECT poll_id, listener_id, fetched_at, count(*) AS items, min(played_at) AS gap_end, max(played_at) AS newest
  FROM ${poll_items}
  GROUP BY ALL
),
gaps AS (
  SELECT *, greatest(
    (SELECT max(played_at) FROM fact_recently_played f WHERE f.listener_id = polls.listener_id),
    max(newest) OVER (
      PARTITION BY listener_id ORDER BY fetched_at, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  ) AS gap_start
  FROM polls
)
SELECT poll_id, listener_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM gaps
WHERE items >= 50 AND gap_start < gap_end
