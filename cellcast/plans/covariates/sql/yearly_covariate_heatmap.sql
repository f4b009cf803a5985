-- uses: severity_heatmap, cell_countries, indicator_values
SELECT month, grid_r, grid_c, level, c.country_code,
       arg_max(value, year) FILTER (indicator_name = 'gdp_per_capita') AS gdp,
       max(year) FILTER (indicator_name = 'gdp_per_capita') AS gdp_year,
       arg_max(value, year) FILTER (indicator_name = 'pop_density') AS pop_density,
       max(year) FILTER (indicator_name = 'pop_density') AS pop_year
FROM severity_heatmap
JOIN cell_countries c USING (grid_r, grid_c)
LEFT JOIN indicator_values i ON i.country_code = c.country_code AND i.year <= year(month)
GROUP BY ALL
