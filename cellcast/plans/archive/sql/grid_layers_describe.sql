-- uses: grid_layers_normalize
SELECT layer, stage, grid_c, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (
    SELECT layer, grid_c, unnest(['raw', 'normalized']) AS stage, unnest([value, normalized]) AS v
    FROM (SELECT DISTINCT number AS layer, grid_c FROM stored_cells WHERE kind = 'layer')
    LEFT JOIN grid_layers_normalize USING (layer, grid_c)
)
GROUP BY ALL
