-- uses: measure_values
WITH deviations AS (
    SELECT *, v - avg(v) OVER (PARTITION BY measure) AS d FROM measure_values
), moments AS (
    SELECT measure, count(v) AS n, avg(v) AS mean, var_samp(v) AS variance, min(v) = max(v) AS constant,
           avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4
    FROM (SELECT unnest(['best', 'age', 'capital_gain', 'hours_per_week', 'speed']) AS measure)
    LEFT JOIN deviations USING (measure)
    GROUP BY measure
)
SELECT measure, n, mean, variance, sqrt(variance) AS std,
       CASE WHEN n < 3 THEN NULL WHEN constant THEN 0 ELSE m3 / m2 ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN constant THEN 0
            ELSE ((n + 1) * (m4 / m2 ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM moments
