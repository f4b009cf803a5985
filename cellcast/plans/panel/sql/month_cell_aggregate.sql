-- uses: clean_events
SELECT last_day(date_start) AS month,
       (200 * least(99, floor((latitude + 90) / 1.8e0)) + least(199, floor((longitude + 180) / 1.8e0)))::INT AS cell_id,
       sum(best_w) AS deaths, count(*) AS events, sum(deaths_civilians)::BIGINT AS deaths_civilians,
       avg(latitude) AS lat_mean, avg(longitude) AS lon_mean
FROM clean_events
GROUP BY ALL
