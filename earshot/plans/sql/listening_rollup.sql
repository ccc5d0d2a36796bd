SELECT date_trunc('month', utc)::DATE AS month_start, isodow(utc)::INTEGER AS weekday_no,
       hour(utc)::INTEGER AS hour_of_day, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
       count(DISTINCT track_id) AS tracks, sum(duration_ms)::BIGINT AS total_ms
FROM ${distinct_plays} LEFT JOIN dim_tracks USING (track_id)
GROUP BY CUBE (month_start, weekday_no, hour_of_day)
HAVING count(*) > 0
