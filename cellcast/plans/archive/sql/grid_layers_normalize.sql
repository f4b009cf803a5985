-- uses: stored_cells
SELECT number AS layer, grid_r, grid_c, value,
       (value - min(value) OVER layer) / coalesce(nullif(max(value) OVER layer - min(value) OVER layer, 0), 1)
           AS normalized
FROM stored_cells
WHERE kind = 'layer' AND value IS NOT NULL
WINDOW layer AS (PARTITION BY number)
