-- uses: readable_days
SELECT event_id, last_day(day) AS month_end, year(day)::INT AS year, month(day)::INT AS month_num,
       strftime(day, '%Y-%m') AS month_label,
       if(isfinite(latitude), least(99, greatest(0, floor((latitude + 90) / 1.8e0))), NULL)::INT AS row_south,
       if(isfinite(latitude), least(99, greatest(0, floor((90 - latitude) / 1.8e0))), NULL)::INT AS row_north,
       if(isfinite(longitude), least(199, greatest(0, floor((longitude + 180) / 1.8e0))), NULL)::INT AS grid_c,
       200 * row_south + grid_c AS cell_id
FROM conflict_events
LEFT JOIN readable_days ON text = date_start
