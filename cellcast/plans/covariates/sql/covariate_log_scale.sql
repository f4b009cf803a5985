-- uses: covariate_grids
SELECT grid_r, grid_c,
       (g - min(g) OVER ()) / coalesce(nullif(max(g) OVER () - min(g) OVER (), 0), 1) AS gdp_log,
       (p - min(p) OVER ()) / coalesce(nullif(max(p) OVER () - min(p) OVER (), 0), 1) AS pop_log
FROM (SELECT *, ln(if(gdp > 0, gdp, NULL)) AS g, ln(if(pop_density > 0, pop_density, NULL)) AS p FROM covariate_grids)
