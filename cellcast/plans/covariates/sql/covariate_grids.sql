-- uses: cell_countries, indicator_values
SELECT grid_r, grid_c, latitude, longitude, country_code,
       max(value) FILTER (indicator_name = 'gdp_per_capita') AS gdp,
       max(value) FILTER (indicator_name = 'pop_density') AS pop_density
FROM cell_countries
LEFT JOIN (SELECT * FROM indicator_values WHERE year = 2000) USING (country_code)
GROUP BY ALL
