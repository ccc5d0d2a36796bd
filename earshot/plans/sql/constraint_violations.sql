SELECT * FROM (VALUES
  ('recently_played_tracks', 'not_null', 'track_id',
    (SELECT count(*) FROM recently_played_tracks WHERE track_id IS NULL)),
  ('recently_played_tracks', 'not_null', 'track_name',
    (SELECT count(*) FROM recently_played_tracks WHERE track_name IS NULL)),
  ('recently_played_tracks', 'not_null', 'artist',
    (SELECT count(*) FROM recently_played_tracks WHERE artist IS NULL)),
  ('recently_played_tracks', 'not_null', 'played_at',
    (SELECT count(*) FROM recently_played_tracks WHERE played_at IS NULL)),
  ('dim_artists', 'unique', 'artist_id',
    (SELECT count(*) FROM (SELECT 1 FROM dim_artists GROUP BY artist_id HAVING count(artist_id) > 1))),
  ('dim_tracks', 'unique', 'track_id',
    (SELECT count(*) FROM (SELECT 1 FROM dim_tracks GROUP BY track_id HAVING count(track_id) > 1))),
  ('dim_genres', 'unique', 'genre_name',
    (SELECT count(*) FROM (SELECT 1 FROM dim_genres GROUP BY genre_name HAVING count(genre_name) > 1))),
  ('recently_played_tracks', 'unique', 'listener_id,played_at',
    (SELECT count(*) FROM (
      SELECT 1 FROM recently_played_tracks GROUP BY listener_id, played_at HAVING count(played_at) > 1))),
  ('fact_recently_played', 'unique', 'listener_id,played_at',
    (SELECT count(*) FROM (
      SELECT 1 FROM fact_recently_played GROUP BY listener_id, played_at HAVING count(played_at) > 1))),
  ('bridge_track_artists', 'foreign_key', 'track_id',
    (SELECT count(track_id) FROM bridge_track_artists ANTI JOIN dim_tracks USING (track_id))),
  ('bridge_track_artists', 'foreign_key', 'artist_id',
    (SELECT count(artist_id) FROM bridge_track_artists ANTI JOIN dim_artists USING (artist_id))),
  ('bridge_artist_genres', 'foreign_key', 'artist_id',
    (SELECT count(artist_id) FROM bridge_artist_genres ANTI JOIN dim_artists USING (artist_id))),
  ('bridge_artist_genres', 'foreign_key', 'genre_id',
    (SELECT count(genre_id) FROM bridge_artist_genres ANTI JOIN dim_genres USING (genre_id))),
  ('fact_recently_played', 'foreign_key', 'track_id',
    (SELECT count(track_id) FROM fact_recently_played ANTI JOIN dim_tracks USING (track_id))),
  ('recently_played_tracks', 'foreign_key', 'track_id',
    (SELECT count(track_id) FROM recently_played_tracks ANTI JOIN dim_tracks USING (track_id))),
  ('dim_artists', 'max_length', 'artist_id',
    (SELECT count(*) FROM dim_artists WHERE length(artist_id) > 50)),
  ('dim_tracks', 'max_length', 'track_id',
    (SELECT count(*) FROM dim_tracks WHERE length(track_id) > 50)),
  ('recently_played_tracks', 'max_length', 'track_id',
    (SELECT count(*) FROM recently_played_tracks WHERE length(track_id) > 50)),
  ('recently_played_tracks', 'int_range', 'duration_s',
    (SELECT count(*) FROM recently_played_tracks
     WHERE duration_s::BIGINT * 1000 NOT BETWEEN -2147483648 AND 2147483647))
) checks (table_name, rule_name, column_name, violations)
