-- uses: full_stencil_set
SELECT * EXCLUDE (split, grid_r, grid_c) FROM full_stencil_set WHERE split = 'train' AND grid_r = 45 AND grid_c = 120
