-- uses: measure_values
WITH bounds AS (
    SELECT measure, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi,
           unnest(range(15))::INT AS bin
    FROM measure_values
    GROUP BY measure
), bins AS (
    SELECT measure, bin, lo + bin * ((hi - lo) / 15) AS lower_edge,
           if(bin = 14, hi, lo + (bin + 1) * ((hi - lo) / 15)) AS upper_edge
    FROM bounds
)
SELECT measure, bin, lower_edge, upper_edge, count(*) FILTER (lower_edge <= v AND (v < upper_edge OR bin = 14)) AS n
FROM bins
JOIN measure_values USING (measure)
GROUP BY ALL
