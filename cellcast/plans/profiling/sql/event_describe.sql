-- uses: event_cells
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM (
    SELECT column_name, if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) AS v
    FROM event_cells
    WHERE column_name IN ('latitude', 'longitude', 'type_of_violence', 'best', 'deaths_civilians')
)
GROUP BY column_name
