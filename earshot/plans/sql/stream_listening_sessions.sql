SELECT listener_id, first_played_at, last_played_at, plays FROM ${listening_sessions}
