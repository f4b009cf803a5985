SELECT event_id, type_of_violence, best FROM conflict_events WHERE type_of_violence IS DISTINCT FROM 3
