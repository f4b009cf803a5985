-- uses: judged_events
SELECT event_id, start_day AS date_start, coalesce(end_day, start_day) AS date_end, latitude, longitude,
       regexp_replace(country, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS country,
       regexp_replace(region, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS region,
       regexp_replace(adm_1, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS adm_1,
       type_of_violence,
       regexp_replace(side_a, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS side_a,
       regexp_replace(side_b, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS side_b,
       greatest(best, 0) AS best, greatest(deaths_civilians, 0) AS deaths_civilians, source_note, reported_at
FROM judged_events
WHERE on_globe AND start_day IS NOT NULL
