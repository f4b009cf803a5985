SELECT unnest(['meeting_id', 'session_type', 'driver', 'time_us', 'speed', 'throttle', 'brake']) AS column_name,
       unnest(range(1, 8))::INT AS position,
       unnest(['bigint', 'string', 'string', 'bigint', 'double', 'double', 'boolean']) AS data_type, count(*) AS n_rows,
       unnest([count(meeting_id), count(session_type), count(driver), count(time_us),
       count(*) FILTER (NOT isnan(speed)),
               count(*) FILTER (NOT isnan(throttle)), count(brake)]) AS non_null
FROM race_telemetry
