-- uses: severity_heatmap, covariate_grids
SELECT month, grid_r, grid_c, deaths, level, country_code, gdp, pop_density
FROM severity_heatmap JOIN covariate_grids USING (grid_r, grid_c)
