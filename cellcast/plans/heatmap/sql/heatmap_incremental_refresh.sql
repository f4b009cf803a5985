-- uses: severity_heatmap, event_store_upsert
WITH shares AS (
    SELECT unnest(months) AS month, latitude, longitude, coalesce(best, 0) / len(months) AS share
    FROM event_store_upsert e
    JOIN span_months s ON e.date_start = s.date_start AND e.date_end IS NOT DISTINCT FROM s.date_end
    WHERE isfinite(latitude) AND isfinite(longitude)
), totals AS (
    SELECT month, least(99, greatest(0, floor((90 - latitude) / 1.8e0)))::INT AS grid_r,
           least(199, greatest(0, floor((longitude + 180) / 1.8e0)))::INT AS grid_c, round(sum(share), 6) AS deaths
    FROM shares
    GROUP BY ALL
), rebuilt AS (
    SELECT *, CASE WHEN deaths <= 0 THEN 0 WHEN deaths <= 5 THEN 1 WHEN deaths <= 100 THEN 2 ELSE 3 END AS level
           FROM totals
)
SELECT month, grid_r, grid_c, coalesce(o.deaths, 0) AS old_deaths, coalesce(n.deaths, 0) AS new_deaths,
       coalesce(o.level, 0) AS old_level, coalesce(n.level, 0) AS new_level
FROM severity_heatmap o
FULL JOIN rebuilt n USING (month, grid_r, grid_c)
WHERE old_deaths <> new_deaths
