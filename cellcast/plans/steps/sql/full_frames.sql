-- uses: dense_levels
SELECT frame, grid_r, grid_c, level FROM dense_levels
