WITH links AS MATERIALIZED ${links_added_after_load},
counts (table_name, rows_before, rows_inserted) AS (
  SELECT 'dim_artists', (SELECT count(*) FROM dim_artists), count(*)
  FROM ${polled_artists} ANTI JOIN dim_artists USING (artist_id)
  UNION ALL
  SELECT 'dim_tracks', (SELECT count(*) FROM dim_tracks), count(*)
  FROM ${polled_tracks} ANTI JOIN dim_tracks USING (track_id)
  UNION ALL
  SELECT 'bridge_track_artists', (SELECT count(*) FROM bridge_track_artists), count(*)
  FROM ${loaded_credits} ANTI JOIN bridge_track_artists USING (track_id, artist_id)
  UNION ALL
  SELECT 'fact_recently_played', (SELECT count(*) FROM fact_recently_played), count(*)
  FROM ${inserted_plays}
  UNION ALL
  SELECT 'dim_genres', (SELECT count(*) FROM dim_genres), count(DISTINCT genre_name)
  FROM links ANTI JOIN dim_genres USING (genre_name)
  UNION ALL
  SELECT 'bridge_artist_genres', (SELECT count(*) FROM bridge_artist_genres), count(*) FROM links
)
SELECT *, rows_before + rows_inserted AS rows_after FROM counts
