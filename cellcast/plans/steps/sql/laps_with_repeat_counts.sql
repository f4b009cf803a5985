SELECT lap_id, meeting_id, session_type, driver, lap_number, count(*) OVER same AS n_rows,
       min(lap_id) OVER same AS first_lap_id
FROM race_laps
WINDOW same AS (PARTITION BY meeting_id, session_type, driver, lap_number)
