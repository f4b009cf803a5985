SELECT event_id, reported_at, year(reported_at)::INT AS year, month(reported_at)::INT AS month_num,
       strftime(reported_at, '%Y-%m') AS month_label
FROM conflict_events
