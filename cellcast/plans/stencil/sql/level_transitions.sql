-- uses: neighbour_levels
SELECT split, level, next_level, count(frame) AS n,
       count(frame) / nullif(sum(count(frame)) OVER (PARTITION BY split, level), 0) AS share
FROM (SELECT unnest(['train', 'test']) AS split, (range // 4)::INT AS level, (range % 4)::INT AS next_level
       FROM range(16))
LEFT JOIN (SELECT frame, split, center AS level, next_level FROM neighbour_levels) USING (split, level, next_level)
GROUP BY split, level, next_level
