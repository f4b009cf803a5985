-- uses: heatmap_by_split
SELECT frame::BIGINT AS frame, grid_r, grid_c, deaths AS value FROM heatmap_by_split WHERE deaths <> 0
