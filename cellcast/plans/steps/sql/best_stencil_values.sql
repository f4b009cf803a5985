-- uses: stencil_training_set, mutual_info_scores
SELECT frame, grid_r, grid_c, split, feature, value
FROM stencil_training_set UNPIVOT INCLUDE NULLS (value FOR feature IN (center, north, south, east, west, pop_norm,
       gdp_norm))
WHERE feature IN (SELECT feature FROM mutual_info_scores WHERE rank <= 3)
