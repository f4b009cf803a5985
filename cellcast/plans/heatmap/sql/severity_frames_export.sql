-- uses: dense_levels, ever_active_mask
SELECT 'grid_' || frame AS matrix, month, grid_r, string_agg(level || '.0', ',' ORDER BY grid_c) AS line
FROM dense_levels
GROUP BY ALL
UNION ALL
SELECT 'union_grid', NULL, grid_r, string_agg(active::VARCHAR, ',' ORDER BY grid_c)
FROM ever_active_mask
GROUP BY grid_r
