SELECT event_id, latitude, longitude FROM conflict_events
WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
