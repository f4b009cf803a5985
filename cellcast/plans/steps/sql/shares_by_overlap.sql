-- uses: placed_events
SELECT event_id, unnest(touched)::DATE AS month,
       least(99, greatest(0, floor((90 - latitude) / 1.8e0)))::INT AS grid_r,
       least(199, greatest(0, floor((longitude + 180) / 1.8e0)))::INT AS grid_c,
       len(touched)::INT AS n_months, best / len(touched) AS share
FROM (
    SELECT *, generate_series(date_trunc('month', start_day), greatest(start_day, end_day), INTERVAL 1 MONTH) AS touched
    FROM placed_events
)
