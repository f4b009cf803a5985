-- uses: stored_cells
SELECT number AS layer, grid_r, grid_c, value FROM stored_cells WHERE kind = 'layer'
