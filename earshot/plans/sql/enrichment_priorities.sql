SELECT artist_id, lookup_name, count(play_id) AS plays,
       count(play_id) FILTER (
         track_id NOT IN (SELECT track_id FROM bridge_track_artists JOIN bridge_artist_genres USING (artist_id))
       ) AS plays_without_genre
FROM ${artists_missing_genres}
LEFT JOIN bridge_track_artists USING (artist_id)
LEFT JOIN ${distinct_plays} USING (track_id)
GROUP BY ALL
