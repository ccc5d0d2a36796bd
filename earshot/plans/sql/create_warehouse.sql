WITH counts AS (
  SELECT 'recently_played_tracks' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM (SELECT DISTINCT * FROM recently_played_tracks)
  UNION ALL BY NAME
  SELECT 'dim_artists' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM (SELECT DISTINCT * FROM dim_artists)
  UNION ALL BY NAME
  SELECT 'dim_tracks' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM (SELECT DISTINCT * FROM dim_tracks)
  UNION ALL BY NAME
  SELECT 'dim_genres' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM (SELECT DISTINCT * FROM dim_genres)
  UNION ALL BY NAME
  SELECT 'bridge_track_artists' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM (SELECT DISTINCT * FROM bridge_track_artists)
  UNION ALL BY NAME
  SELECT 'bridge_artist_genres' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM (SELECT DISTINCT * FROM bridge_artist_genres)
  UNION ALL BY NAME
  SELECT 'fact_recently_played' AS table_name, count(*) AS row_count, count(COLUMNS(*))
  FROM (SELECT DISTINCT * FROM fact_recently_played)
),
filled AS (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_rows)
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      ELSE 'timestamp' END AS data_type,
       row_count, row_count - filled_rows AS null_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
