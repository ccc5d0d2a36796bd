SELECT track_id, track_name, artist, count(*) AS plays
FROM ${star_flat_view}
WHERE track_id IS NOT NULL AND id IN (SELECT play_id FROM ${distinct_plays})
GROUP BY ALL
ORDER BY plays DESC, track_id
LIMIT 5
