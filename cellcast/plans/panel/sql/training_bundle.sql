-- uses: scaler_statistics
-- All 15 components are a rotation, which keeps each row's length.
SELECT split, month, label, count(*) // 15 AS n_rows, sum(value) FILTER (feature = 'deaths') AS deaths,
       sum(((value - mean) / scale) ** 2) AS scaled_sum_sq, scaled_sum_sq AS score_sum_sq
FROM panel_values
JOIN scaler_statistics USING (feature)
GROUP BY split, month, label
