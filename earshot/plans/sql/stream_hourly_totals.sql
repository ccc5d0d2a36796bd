SELECT to_timestamp(floor(epoch(played_at) / 3600) * 3600) AS hour_start, count(*) AS play_count,
       count(DISTINCT listener_id) AS listeners
FROM ${polled_plays}
GROUP BY ALL
