-- uses: readable_days
SELECT row_number() OVER (ORDER BY day NULLS LAST, event_id, reported_at, best NULLS LAST) AS position,
       day AS start_day, event_id, reported_at, best
FROM conflict_events
LEFT JOIN readable_days ON text = date_start
