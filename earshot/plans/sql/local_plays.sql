-- Each play with its time on the listener's wall clock.
SELECT p.*, timezone(coalesce(z.name, 'UTC'), p.played_at) AS local_time
FROM ${distinct_plays} p
LEFT JOIN listeners l USING (listener_id)
LEFT JOIN pg_timezone_names() z ON z.name = l.time_zone
