-- uses: stored_cells
SELECT 'grid_' || number || '.csv' AS file_name, grid_r,
       string_agg(coalesce(value::VARCHAR, ''), ',' ORDER BY grid_c) AS line
FROM stored_cells
WHERE kind = 'grid'
GROUP BY ALL
