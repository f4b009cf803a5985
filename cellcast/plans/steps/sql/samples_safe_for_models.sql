SELECT * REPLACE (if(isfinite(speed), speed, 0) AS speed, if(isfinite(throttle), throttle, 0) AS throttle)
FROM race_telemetry
