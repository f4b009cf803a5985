SELECT event_id, best, CASE WHEN best > 100 THEN 3 WHEN best > 5 THEN 2 WHEN best > 0 THEN 1 ELSE 0 END AS level,
       ['Seguro', 'Bajo', 'Medio', 'Alto'][level + 1] AS level_name,
       ['white', 'yellow', 'orange', 'red'][level + 1] AS colour
FROM conflict_events
