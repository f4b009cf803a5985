-- uses: severity_heatmap
WITH counts AS (
    SELECT month, least(99, greatest(0, floor((90 - latitude) / 1.8e0)))::INT AS grid_r,
           least(199, greatest(0, floor((longitude + 180) / 1.8e0)))::INT AS grid_c, count(*) AS n_shares
    FROM spread_events_over_months
    GROUP BY ALL
)
SELECT month, grid_r, grid_c, deaths, level, n_shares FROM severity_heatmap JOIN counts USING (month, grid_r, grid_c)
