-- uses: neighbour_levels, covariate_grids_normalized
SELECT frame, month, split, grid_r, grid_c, center / 3 AS center, north / 3 AS north, south / 3 AS south,
       east / 3 AS east, west / 3 AS west, pop_norm, gdp_norm, next_level / 3 AS target
FROM neighbour_levels
JOIN covariate_grids_normalized USING (grid_r, grid_c)
WHERE next_level IS NOT NULL
