SELECT *, if(speed IS NULL, NULL, least(speed, quantile_cont(speed, 0.99) OVER ())) AS speed_w
FROM (SELECT meeting_id, session_type, driver, time_us, if(isfinite(speed), speed, NULL) AS speed FROM race_telemetry)
