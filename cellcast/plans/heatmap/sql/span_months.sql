-- uses: readable_days
-- The months that each pair of date texts counts for.
SELECT date_start, date_end, start_day, end_day,
       if(len(covered) > 0, covered, [last_day(start_day - 1) + 1]) AS months
FROM (
    SELECT date_start, date_end, s.day AS start_day, coalesce(t.day, s.day) AS end_day,
           [m::DATE FOR m IN generate_series(date_trunc('month', s.day), coalesce(t.day, s.day), INTERVAL 1 MONTH)
            IF m >= s.day] AS covered
    FROM (SELECT date_start, date_end FROM conflict_events UNION SELECT date_start, date_end FROM event_revisions)
    JOIN readable_days s ON s.text = date_start
    LEFT JOIN readable_days t ON t.text = date_end
)
