SELECT trim(piece, ' ') AS artist_name, count(*) AS plays
FROM recently_played_tracks, unnest(string_split(nullif(artist, ''), ',')) AS pieces (piece)
GROUP BY ALL
ORDER BY plays DESC, artist_name
LIMIT 5
