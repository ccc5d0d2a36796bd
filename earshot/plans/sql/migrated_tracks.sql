-- Each legacy track as its lowest sound row describes it.
SELECT track_id, track_name, album AS album_name, duration_s * 1000 AS duration_ms
FROM ${sound_legacy_rows}
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY id) = 1
