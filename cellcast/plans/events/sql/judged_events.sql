-- uses: readable_days
-- The distinct raw events with their number of copies, their days and the verdict on their coordinates.
SELECT e.*, s.day AS start_day, t.day AS end_day,
       coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS on_globe
FROM (SELECT *, count(*) AS copies FROM conflict_events GROUP BY ALL) e
LEFT JOIN readable_days s ON s.text = date_start
LEFT JOIN readable_days t ON t.text = date_end
