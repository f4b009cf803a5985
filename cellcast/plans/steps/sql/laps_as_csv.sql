SELECT * REPLACE (nullif(session_type, '') AS session_type, nullif(driver, '') AS driver) FROM race_laps
