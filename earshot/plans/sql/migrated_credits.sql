-- Each legacy track with every name that any of its sound rows credits.
SELECT DISTINCT track_id, unnest(pieces) AS artist_id FROM ${sound_legacy_rows}
