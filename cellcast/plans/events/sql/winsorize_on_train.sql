-- uses: train_capped_events
SELECT last_day(date_start) AS month, if(date_start < '2022-01-01', 'train', 'test') AS split, cap,
       count(*) AS n_events, count(*) FILTER (best > cap) AS n_capped,
       sum(best)::BIGINT AS deaths_raw, sum(best_w) AS deaths_capped
FROM train_capped_events
GROUP BY ALL
