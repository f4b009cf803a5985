SELECT t.meeting_id, t.session_type, driver, t.time_us, reading_id, w.time_us AS time_us_weather
FROM (SELECT *, row_number() OVER () AS sample_no FROM race_telemetry) t
LEFT JOIN race_weather w
       ON t.meeting_id = w.meeting_id AND t.session_type = w.session_type AND w.time_us - t.time_us IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_no ORDER BY abs(w.time_us - t.time_us), w.time_us, reading_id DESC) = 1
