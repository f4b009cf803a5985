-- uses: scaler_statistics
SELECT month, cell_id, split, label,
       max(z) FILTER (feature = 'cell_id') AS z_cell_id,
       max(z) FILTER (feature = 'deaths') AS z_deaths,
       max(z) FILTER (feature = 'events') AS z_events,
       max(z) FILTER (feature = 'deaths_civilians') AS z_deaths_civilians,
       max(z) FILTER (feature = 'deaths_lag1') AS z_deaths_lag1,
       max(z) FILTER (feature = 'events_lag1') AS z_events_lag1,
       max(z) FILTER (feature = 'deaths_lag3') AS z_deaths_lag3,
       max(z) FILTER (feature = 'events_lag3') AS z_events_lag3,
       max(z) FILTER (feature = 'deaths_lag6') AS z_deaths_lag6,
       max(z) FILTER (feature = 'events_lag6') AS z_events_lag6,
       max(z) FILTER (feature = 'deaths_roll3_mean') AS z_deaths_roll3_mean,
       max(z) FILTER (feature = 'deaths_roll3_sum') AS z_deaths_roll3_sum,
       max(z) FILTER (feature = 'events_roll3_mean') AS z_events_roll3_mean,
       max(z) FILTER (feature = 'month_num') AS z_month_num,
       max(z) FILTER (feature = 'year') AS z_year
FROM (SELECT *, (value - mean) / scale AS z FROM panel_values JOIN scaler_statistics USING (feature) WHERE eventful)
GROUP BY ALL
