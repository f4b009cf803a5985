-- uses: severity_heatmap, cell_countries
SELECT month, country_code, round(sum(deaths), 6) AS deaths, max(level) AS max_level,
       count(*) FILTER (level > 0) AS active_cells, country_cells, active_cells / country_cells AS active_share
FROM severity_heatmap
JOIN (SELECT *, count(*) OVER (PARTITION BY country_code) AS country_cells FROM cell_countries) USING (grid_r, grid_c)
GROUP BY month, country_code, country_cells
