-- uses: covariate_grids
SELECT grid_r, grid_c,
       (gdp - min(gdp) OVER ()) / coalesce(nullif(max(gdp) OVER () - min(gdp) OVER (), 0), 1) AS gdp_norm,
       (pop - min(pop) OVER ()) / coalesce(nullif(max(pop) OVER () - min(pop) OVER (), 0), 1) AS pop_norm
FROM (SELECT *, pop_density AS pop FROM covariate_grids)
