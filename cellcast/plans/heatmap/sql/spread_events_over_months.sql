-- uses: placed_events
SELECT event_id, unnest(months) AS month, latitude, longitude, len(months)::INT AS n_months, best
       / len(months) AS deaths
FROM placed_events
