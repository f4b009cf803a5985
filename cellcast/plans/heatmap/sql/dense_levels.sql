-- uses: frame_index, grid_cells
-- Every cell of every frame.
SELECT frame, month, split, grid_r, grid_c, coalesce(level, 0) AS level
FROM (SELECT frame, month, split, unnest(range(20000)) AS place FROM frame_index)
JOIN grid_cells ON place = 200 * grid_r + grid_c
LEFT JOIN severity_heatmap USING (month, grid_r, grid_c)
