-- uses: severity_heatmap
SELECT month, grid_r, grid_c, level::FLOAT / 3::FLOAT AS scaled FROM severity_heatmap
