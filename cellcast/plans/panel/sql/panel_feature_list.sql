SELECT unnest(names) AS feature, generate_subscripts(names, 1)::INT AS position
FROM (SELECT [
    'cell_id', 'deaths', 'events', 'deaths_civilians', 'deaths_lag1', 'events_lag1', 'deaths_lag3',
    'events_lag3', 'deaths_lag6', 'events_lag6', 'deaths_roll3_mean', 'deaths_roll3_sum',
    'events_roll3_mean', 'month_num', 'year'
] AS names)
