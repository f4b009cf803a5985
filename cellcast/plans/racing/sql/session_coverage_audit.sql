-- uses: lap_nearest_weather, lap_telemetry_summary
WITH facts AS (
    SELECT meeting_id, session_type, 'lap' AS kind, reading_id IS NULL AS no_weather, n_samples = 0 AS no_telemetry
    FROM race_laps JOIN lap_nearest_weather USING (lap_id) JOIN lap_telemetry_summary USING (lap_id)
    UNION ALL BY NAME
    SELECT meeting_id, session_type, 'reading' AS kind FROM race_weather
    UNION ALL BY NAME
    SELECT meeting_id, session_type, 'sample' AS kind, NOT EXISTS (
        SELECT 1 FROM race_laps l
        WHERE l.meeting_id = t.meeting_id AND l.session_type = t.session_type AND l.driver = t.driver
          AND lap_start_us <= time_us AND time_us < lap_end_us) AS stray
    FROM race_telemetry t
)
SELECT meeting_id, session_type, season, count(*) FILTER (kind = 'lap') AS n_laps,
       count(*) FILTER (kind = 'reading') AS n_readings, count(*) FILTER (kind = 'sample') AS n_samples,
       count(*) FILTER (no_weather) AS laps_without_weather, count(*) FILTER (no_telemetry) AS laps_without_telemetry,
       count(*) FILTER (stray) AS stray_samples, n_laps = 0 AS skipped
FROM (SELECT *, unnest(['S', 'Q', 'R']) AS session_type FROM race_schedule WHERE event_format IS DISTINCT
       FROM 'testing')
LEFT JOIN facts USING (meeting_id, session_type)
GROUP BY meeting_id, session_type, season
