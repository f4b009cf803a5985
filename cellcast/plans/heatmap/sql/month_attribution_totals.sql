-- uses: placed_events
WITH rules AS (
    SELECT 'start' AS rule, best, [date_trunc('month', start_day)]::DATE[] AS months FROM placed_events
    UNION ALL
    SELECT 'month_starts', best, months FROM placed_events
    UNION ALL
    SELECT 'overlap', best,
           generate_series(date_trunc('month', start_day), greatest(start_day, end_day), INTERVAL 1 MONTH)::DATE[]
    FROM placed_events
)
SELECT month,
       round(sum(if(rule = 'start', share, 0)), 6) AS by_start,
       round(sum(if(rule = 'month_starts', share, 0)), 6) AS by_month_starts,
       round(sum(if(rule = 'overlap', share, 0)), 6) AS by_overlap
FROM (SELECT rule, unnest(months) AS month, coalesce(best, 0) / len(months) AS share FROM rules)
GROUP BY month
