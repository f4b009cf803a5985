-- uses: severity_heatmap, grid_cells
SELECT grid_r, grid_c, (count(month) > 0)::INT AS active, count(month) AS active_months,
       coalesce(max(level), 0) AS max_level, min(month) AS first_month, max(month) AS last_month
FROM grid_cells
LEFT JOIN (SELECT * FROM severity_heatmap WHERE level > 0) USING (grid_r, grid_c)
GROUP BY grid_r, grid_c
