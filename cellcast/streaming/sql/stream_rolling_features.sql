-- uses: uncapped_events
SELECT last_day(date_start + to_months(age)) AS month,
       (200 * least(99, floor((latitude + 90) / 1.8e0)) + least(199, floor((longitude + 180) / 1.8e0)))::INT AS cell_id,
       sum(if(age = 0, best, 0))::BIGINT AS deaths, sum(best)::BIGINT AS deaths_roll3_sum, count(*) AS events_roll3_sum
FROM (SELECT *, unnest([0, 1, 2]) AS age FROM uncapped_events)
GROUP BY ALL
