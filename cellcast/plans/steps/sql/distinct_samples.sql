SELECT DISTINCT * FROM race_telemetry
