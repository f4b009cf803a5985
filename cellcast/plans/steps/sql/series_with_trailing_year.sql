-- uses: gap_free_series
SELECT *, sum(deaths) OVER recent AS deaths_roll12_sum, max(deaths) OVER recent AS deaths_roll12_max,
       avg(events) OVER recent AS events_roll12_mean
FROM gap_free_series
WINDOW recent AS (PARTITION BY cell_id ORDER BY month ROWS 11 PRECEDING)
