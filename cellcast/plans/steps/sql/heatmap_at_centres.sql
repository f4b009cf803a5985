-- uses: severity_heatmap, cell_centres
SELECT * EXCLUDE (level_name, colour) FROM severity_heatmap JOIN cell_centres USING (grid_r, grid_c)
