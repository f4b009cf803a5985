-- uses: severity_heatmap
SELECT month, grid_r, grid_c, deaths, level FROM severity_heatmap
