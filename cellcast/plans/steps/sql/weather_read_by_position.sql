SELECT reading_id, meeting_id, nullif(session_type, '') AS session_type, time_us,
       if(isnan(COLUMNS('temp|humidity')), NULL, COLUMNS('temp|humidity'))
FROM race_weather
