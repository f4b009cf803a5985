-- uses: stored_cells
SELECT number AS frame, grid_r, grid_c, value FROM stored_cells WHERE kind = 'grid' AND value IS DISTINCT FROM 0
