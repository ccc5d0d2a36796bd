-- The lowest sound legacy row of each play.
SELECT listener_id, played_at, track_id
FROM ${sound_legacy_rows}
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY id) = 1
