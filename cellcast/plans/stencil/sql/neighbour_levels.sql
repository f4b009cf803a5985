-- uses: dense_levels
-- Every cell of every frame with its neighbours' levels and its next level within the split.
SELECT frame, month, split, grid_r, grid_c, level AS center,
       lag(level, 1, 0) OVER meridian AS north, lead(level, 1, 0) OVER meridian AS south,
       if(grid_c = 199, lag(level, 199) OVER parallel, lead(level) OVER parallel) AS east,
       if(grid_c = 0, lead(level, 199) OVER parallel, lag(level) OVER parallel) AS west,
       lead(level) OVER (PARTITION BY split, grid_r, grid_c ORDER BY frame) AS next_level
FROM dense_levels
WINDOW meridian AS (PARTITION BY frame, grid_c ORDER BY grid_r),
       parallel AS (PARTITION BY frame, grid_r ORDER BY grid_c)
