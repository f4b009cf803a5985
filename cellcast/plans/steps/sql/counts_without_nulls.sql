SELECT event_id, coalesce(best, 0) AS best, coalesce(deaths_civilians, 0) AS deaths_civilians FROM conflict_events
