-- The legacy rows with their credits cut at every comma and stripped.
SELECT *, [regexp_replace(p, ${outer_white_space}, '', 'g') FOR p IN string_split(artist, ',')] AS pieces
FROM recently_played_tracks
