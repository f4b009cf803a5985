-- uses: frame_index
SELECT month, grid_r, grid_c, deaths, level, frame, split FROM severity_heatmap JOIN frame_index USING (month)
