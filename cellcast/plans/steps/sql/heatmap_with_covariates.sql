-- uses: severity_heatmap, covariate_grids_normalized
SELECT * EXCLUDE (level_name, colour) FROM severity_heatmap JOIN covariate_grids_normalized USING (grid_r, grid_c)
