SELECT date_trunc('month', utc)::DATE AS month_start, count(*) AS plays,
       count(*) FILTER (track_id IS NULL) AS no_track,
       count(*) FILTER (track_id IS NOT NULL AND NOT credited) AS no_artist,
       count(*) FILTER (credited AND NOT tagged) AS no_genre,
       count(*) FILTER (tagged) AS with_genre,
       count(*) FILTER (tagged) / count(*) AS coverage
FROM (
  SELECT *, track_id IN (SELECT track_id FROM bridge_track_artists) AS credited,
         track_id IN (SELECT track_id FROM bridge_track_artists JOIN bridge_artist_genres USING (artist_id)) AS tagged
  FROM ${distinct_plays}
)
GROUP BY 1
