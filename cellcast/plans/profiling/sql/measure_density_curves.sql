-- uses: measure_values
WITH points AS (
    SELECT measure, count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * count(*) ** -0.2 AS h,
           unnest(range(200))::INT AS point
    FROM measure_values
    GROUP BY measure
    HAVING min(v) < max(v)
), estimates AS (
    SELECT measure, point, x, n * (hi - lo) / 15 AS height,
           sum(copies * exp(-(((x - v) / h) ** 2) / 2) / (n * h * sqrt(2 * pi()))) AS estimate
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM points)
    JOIN (SELECT measure, v, count(*) AS copies FROM measure_values GROUP BY ALL) USING (measure)
    GROUP BY ALL
)
SELECT measure, point, x, if(estimate < 1e-12, 0, estimate) AS density, density * height AS scaled_count FROM estimates
