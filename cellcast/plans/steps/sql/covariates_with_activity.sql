-- uses: ever_active_mask, covariate_grids_normalized
SELECT grid_r, grid_c, active_months, pop_norm, gdp_norm
FROM ever_active_mask JOIN covariate_grids_normalized USING (grid_r, grid_c)
