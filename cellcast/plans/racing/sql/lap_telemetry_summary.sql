SELECT lap_id, count(time_us) AS n_samples, avg(speed) FILTER (isfinite(speed)) AS avg_speed,
       max(throttle) FILTER (isfinite(throttle)) AS max_throttle, avg(brake::INT) AS avg_brake
FROM race_laps l
LEFT JOIN race_telemetry t
       ON l.meeting_id = t.meeting_id AND l.session_type = t.session_type AND l.driver = t.driver
      AND lap_start_us <= time_us AND time_us < lap_end_us
GROUP BY lap_id
