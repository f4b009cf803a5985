SELECT event_id, date_start, latitude, longitude FROM conflict_events
WHERE date_start IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
