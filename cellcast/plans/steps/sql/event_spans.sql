-- uses: event_days
SELECT event_id, date_start, coalesce(date_end, date_start) AS date_end FROM event_days
