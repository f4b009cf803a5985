SELECT meeting_id, session_type, lap_start_us, lap_id FROM race_laps ORDER BY ALL
