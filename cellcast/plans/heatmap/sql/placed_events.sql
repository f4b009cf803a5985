-- uses: span_months
SELECT event_id, latitude, longitude, best, start_day, end_day, months
FROM conflict_events e
JOIN span_months s ON e.date_start = s.date_start AND e.date_end IS NOT DISTINCT FROM s.date_end
WHERE isfinite(latitude) AND isfinite(longitude)
