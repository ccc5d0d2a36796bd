WITH RECURSIVE lines AS (
  SELECT artist, [p FOR p IN pieces IF p <> ''] AS parts, count(*) AS plays FROM ${split_legacy_rows} GROUP BY ALL
),
starts AS (SELECT *, generate_subscripts(parts, 1)::BIGINT AS first_part FROM lines),
runs AS (SELECT *, unnest(generate_series(first_part, len(parts))) AS last_part FROM starts),
longest AS (
  SELECT artist, first_part, last_part, array_to_string(parts[first_part:last_part], ', ') AS spelled
  FROM runs
  WHERE first_part = last_part OR spelled IN (SELECT artist_name FROM dim_artists)
  QUALIFY last_part = max(last_part) OVER (PARTITION BY artist, first_part)
),
walk AS (
  SELECT * FROM longest WHERE first_part = 1
  UNION ALL
  SELECT step.* FROM walk JOIN longest step ON step.artist = walk.artist AND step.first_part = walk.last_part + 1
)
SELECT spelled AS artist_name, sum(plays)::BIGINT AS plays, spelled IN (SELECT artist_name FROM dim_artists) AS is_known
FROM (SELECT DISTINCT artist, spelled FROM walk) JOIN lines USING (artist)
GROUP BY spelled
