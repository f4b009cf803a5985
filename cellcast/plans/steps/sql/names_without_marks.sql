SELECT event_id,
       if(COLUMNS('^(country|region|adm_1|side_a|side_b)$') IN (' ?', '? ', '?', 'N/A', 'n.a.', '-', 'missing', '.'),
          NULL, COLUMNS('^(country|region|adm_1|side_a|side_b)$'))
FROM conflict_events
