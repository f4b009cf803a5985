-- uses: dense_month_panel
SELECT *,
       CASE WHEN round(deaths, 6) = 0 THEN 0 WHEN round(deaths, 6) <= 5 THEN 1
            WHEN round(deaths, 6) <= 20 THEN 2 ELSE 3 END AS label,
       lag(deaths, 1, 0) OVER series AS deaths_lag1, lag(events, 1, 0) OVER series AS events_lag1,
       lag(deaths, 3, 0) OVER series AS deaths_lag3, lag(events, 3, 0) OVER series AS events_lag3,
       lag(deaths, 6, 0) OVER series AS deaths_lag6, lag(events, 6, 0) OVER series AS events_lag6,
       avg(deaths) OVER (series ROWS 2 PRECEDING) AS deaths_roll3_mean,
       sum(deaths) OVER (series ROWS 2 PRECEDING) AS deaths_roll3_sum,
       avg(events) OVER (series ROWS 2 PRECEDING) AS events_roll3_mean,
       month(month)::INT AS month_num, year(month)::INT AS year,
       if(month < '2022-01-01', 'train', 'test') AS split
FROM dense_month_panel
WINDOW series AS (PARTITION BY cell_id ORDER BY month)
