SELECT lap_id, reading_id, (time_us - lap_start_us) / 1e6 AS gap_s,
       if(isfinite(air_temp), air_temp, NULL) AS air_temp, if(isfinite(track_temp), track_temp, NULL) AS track_temp,
       if(isfinite(humidity), humidity, NULL) AS humidity
FROM race_laps l
LEFT JOIN race_weather w
       ON l.meeting_id = w.meeting_id AND l.session_type = w.session_type AND time_us - lap_start_us IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lap_id ORDER BY abs(time_us - lap_start_us), time_us, reading_id DESC) = 1
