-- uses: lap_nearest_weather, lap_telemetry_summary
WITH measured AS (
    SELECT meeting_id, session_type, measure, lap_time_us AS x, round(value, 6) AS y
    FROM (FROM race_laps JOIN lap_nearest_weather USING (lap_id) JOIN lap_telemetry_summary USING (lap_id))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (air_temp, track_temp, humidity, avg_speed, max_throttle, avg_brake))
), counts AS (
    SELECT *, count(*)::DOUBLE AS n FROM measured WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL
), taus AS (
    SELECT meeting_id, session_type, measure,
           sum(a.n * b.n * sign(a.x - b.x) * sign(a.y - b.y))
           / nullif(sqrt(sum(a.n * b.n * abs(sign(a.x - b.x))) * sum(a.n * b.n * abs(sign(a.y - b.y)))), 0) AS tau
    FROM counts a JOIN counts b USING (meeting_id, session_type, measure)
    GROUP BY ALL
)
SELECT meeting_id, session_type, measure, count(x + y) AS n_laps, tau
FROM measured
LEFT JOIN taus USING (meeting_id, session_type, measure)
GROUP BY ALL
