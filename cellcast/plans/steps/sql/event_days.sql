-- uses: readable_days
SELECT event_id, s.day AS date_start, t.day AS date_end
FROM conflict_events
LEFT JOIN readable_days s ON s.text = date_start
LEFT JOIN readable_days t ON t.text = date_end
