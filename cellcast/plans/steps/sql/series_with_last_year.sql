-- uses: gap_free_series
SELECT *, lag(deaths, 1, 0) OVER series AS deaths_lag1, lag(events, 1, 0) OVER series AS events_lag1,
       lag(deaths, 12, 0) OVER series AS deaths_lag12, lag(events, 12, 0) OVER series AS events_lag12
FROM gap_free_series
WINDOW series AS (PARTITION BY cell_id ORDER BY month)
