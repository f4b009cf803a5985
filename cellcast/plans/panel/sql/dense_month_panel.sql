-- uses: month_cell_aggregate
WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(month)), max(month), INTERVAL 1 MONTH))) AS month
    FROM month_cell_aggregate
)
SELECT month, cell_id, coalesce(deaths, 0) AS deaths, coalesce(events, 0) AS events,
       coalesce(deaths_civilians, 0) AS deaths_civilians,
       coalesce(lat_mean, 0) AS lat_mean, coalesce(lon_mean, 0) AS lon_mean
FROM (SELECT month, unnest(range(20000))::INT AS cell_id FROM months)
LEFT JOIN month_cell_aggregate USING (month, cell_id)
