SELECT lap_id, meeting_id, session_type, driver, lap_time_us FROM race_laps ORDER BY lap_time_us, lap_id LIMIT 10
