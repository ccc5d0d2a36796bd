WITH polls AS (
  SELECT interval_hours, listener_id, count(*) AS plays, greatest(count(*) - 50, 0) AS lost
  FROM (SELECT *, unnest([1, 2, 3, 6, 12, 24]) AS interval_hours FROM ${distinct_plays})
  GROUP BY interval_hours, listener_id, utc::DATE, hour(utc) // interval_hours
)
SELECT interval_hours, count(*) FILTER (lost > 0) AS overflowing_polls,
       count(DISTINCT listener_id) FILTER (lost > 0) AS listeners_affected,
       sum(lost)::BIGINT AS lost_plays, sum(lost) / sum(plays) AS lost_share
FROM polls
GROUP BY interval_hours
