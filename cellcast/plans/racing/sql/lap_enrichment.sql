-- uses: lap_nearest_weather, lap_telemetry_summary
SELECT lap_id, meeting_id, session_type, season, event_name, event_date, driver, lap_number,
       lap_start_us / 1e6 AS lap_start_s, lap_end_us / 1e6 AS lap_end_s, lap_time_us / 1e6 AS lap_time_s,
       sector1_us / 1e6 AS sector1_s, sector2_us / 1e6 AS sector2_s, sector3_us / 1e6 AS sector3_s,
       air_temp, track_temp, humidity, avg_speed, max_throttle, avg_brake
FROM race_laps
JOIN race_schedule USING (meeting_id)
JOIN lap_nearest_weather USING (lap_id)
JOIN lap_telemetry_summary USING (lap_id)
WHERE event_format IS DISTINCT FROM 'testing' AND session_type IN ('S', 'Q', 'R')
