-- uses: severity_heatmap
SELECT (row_number() OVER (ORDER BY month) - 1)::INT AS frame, month, strftime(month, '%Y-%m') AS month_label,
       if(row_number() OVER (ORDER BY month) <= count(*) OVER () * 349 // 433, 'train', 'test') AS split,
       date_diff('month', month, lead(month) OVER (ORDER BY month))::INT AS months_to_next,
       20000 - count(*) FILTER (level > 0) AS cells_level0, count(*) FILTER (level = 1) AS cells_level1,
       count(*) FILTER (level = 2) AS cells_level2, count(*) FILTER (level = 3) AS cells_level3
FROM severity_heatmap
GROUP BY month
