-- uses: spread_events_over_months
SELECT *, CASE WHEN deaths <= 0 THEN 0 WHEN deaths <= 5 THEN 1 WHEN deaths <= 100 THEN 2 ELSE 3 END AS level,
       ['Seguro', 'Bajo', 'Medio', 'Alto'][level + 1] AS level_name,
       ['white', 'yellow', 'orange', 'red'][level + 1] AS colour
FROM (
    SELECT month, least(99, greatest(0, floor((90 - latitude) / 1.8e0)))::INT AS grid_r,
           least(199, greatest(0, floor((longitude + 180) / 1.8e0)))::INT AS grid_c,
           round(sum(coalesce(deaths, 0)), 6) AS deaths
    FROM spread_events_over_months
    GROUP BY ALL
)
