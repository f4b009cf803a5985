-- uses: full_stencil_set, stencil_column_list
-- One row per distinct train row (pattern) and column; n train rows are like it.
SELECT pattern, n, target, unnest([center, north, south, east, west, pop_norm, gdp_norm, target]) AS value,
       unnest(range(1, 9)) AS position
FROM (
    SELECT center, north, south, east, west, pop_norm, gdp_norm, target, count(*)::DOUBLE AS n,
           row_number() OVER () AS pattern
    FROM full_stencil_set
    WHERE split = 'train'
    GROUP BY center, north, south, east, west, pop_norm, gdp_norm, target
)
