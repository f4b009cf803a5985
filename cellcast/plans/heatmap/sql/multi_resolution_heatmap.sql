-- uses: spread_events_over_months
SELECT *, CASE WHEN deaths <= 0 THEN 0 WHEN deaths <= 5 THEN 1 WHEN deaths <= 100 THEN 2 ELSE 3 END AS level
FROM (
    SELECT grid_rows, month,
           least(grid_rows - 1, greatest(0, floor((90 - latitude) / (180 / grid_rows))))::INT AS grid_r,
           least(2 * grid_rows - 1, greatest(0, floor((longitude + 180) / (180 / grid_rows))))::INT AS grid_c,
           round(sum(coalesce(deaths, 0)), 6) AS deaths
    FROM (SELECT *, unnest([25, 100, 400, 1600]) AS grid_rows FROM spread_events_over_months)
    GROUP BY ALL
)
