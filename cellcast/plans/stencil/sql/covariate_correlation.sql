-- uses: dense_levels, covariate_grids_normalized
WITH counts AS (
    SELECT month, covariate, level AS x, y, count(*)::DOUBLE AS n
    FROM dense_levels
    JOIN (UNPIVOT covariate_grids_normalized ON gdp_norm, pop_norm INTO NAME covariate VALUE y) USING (grid_r, grid_c)
    GROUP BY ALL
), taus AS (
    SELECT month, covariate,
           sum(a.n * b.n * sign(a.x - b.x) * sign(a.y - b.y))
           / nullif(sqrt(sum(a.n * b.n * abs(sign(a.x - b.x))) * sum(a.n * b.n * abs(sign(a.y - b.y)))), 0) AS tau
    FROM counts a JOIN counts b USING (month, covariate)
    GROUP BY ALL
)
SELECT month, covariate, coalesce(sum(n), 0)::BIGINT AS n_cells, tau
FROM (SELECT month, unnest(['gdp_norm', 'pop_norm']) AS covariate FROM frame_index)
LEFT JOIN taus USING (month, covariate)
LEFT JOIN counts USING (month, covariate)
GROUP BY ALL
