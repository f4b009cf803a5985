SELECT unnest(names) AS feature, generate_subscripts(names, 1)::INT AS position
FROM (SELECT ['center', 'north', 'south', 'east', 'west', 'pop_norm', 'gdp_norm', 'target'] AS names)
