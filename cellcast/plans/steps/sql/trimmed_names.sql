SELECT event_id,
       regexp_replace(COLUMNS('^(country|region|adm_1|side_a|side_b)$'),
                      '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
FROM conflict_events
