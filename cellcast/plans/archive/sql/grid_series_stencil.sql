-- uses: stored_cells
WITH cells AS (
    SELECT number AS frame, grid_r, grid_c, value / 3 AS center FROM stored_cells WHERE kind = 'grid'
)
SELECT frame, grid_r, grid_c, center,
       lag(center, 1, 0) OVER meridian AS north, lead(center, 1, 0) OVER meridian AS south,
       if(grid_c = 199, lag(center, 199) OVER parallel, lead(center) OVER parallel) AS east,
       if(grid_c = 0, lead(center, 199) OVER parallel, lag(center) OVER parallel) AS west,
       target
FROM cells
JOIN (SELECT frame - 1 AS frame, grid_r, grid_c, center AS target FROM cells) USING (frame, grid_r, grid_c)
WINDOW meridian AS (PARTITION BY frame, grid_c ORDER BY grid_r),
       parallel AS (PARTITION BY frame, grid_r ORDER BY grid_c)
QUALIFY center <> 0 OR north <> 0 OR south <> 0 OR east <> 0 OR west <> 0 OR target <> 0
