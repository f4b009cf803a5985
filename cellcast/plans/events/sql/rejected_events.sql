-- uses: judged_events
SELECT event_id, reason, date_start, if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude, best
FROM (
    SELECT *, unnest(list_append(repeat(['duplicate'], copies - 1), CASE
        WHEN coalesce(isnan(latitude), true) OR coalesce(isnan(longitude), true) THEN 'missing_coordinates'
        WHEN NOT on_globe THEN 'coordinates_out_of_range'
        WHEN date_start IS NULL THEN 'missing_start'
        WHEN start_day IS NULL THEN 'unreadable_start'
    END)) AS reason
    FROM judged_events
)
WHERE reason IS NOT NULL
