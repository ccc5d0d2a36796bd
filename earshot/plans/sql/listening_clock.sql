SELECT weekday_no::INTEGER AS weekday_no, hour_of_day::INTEGER AS hour_of_day,
       count(play_id) AS plays, count(DISTINCT listener_id) AS listeners,
       count(play_id) / greatest(sum(count(play_id)) OVER (), 1) AS play_share
FROM (SELECT cell // 24 + 1 AS weekday_no, cell % 24 AS hour_of_day FROM range(168) cells (cell))
LEFT JOIN ${local_plays} ON isodow(local_time) = weekday_no AND hour(local_time) = hour_of_day
GROUP BY 1, 2
