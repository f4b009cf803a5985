-- uses: event_cells
SELECT column_name, position, (SELECT count(*) FROM conflict_events) AS n_rows, sum(n)::BIGINT AS non_null,
       count(text) AS n_distinct, max(n) AS top_count,
       sum(if(text IN (' ?', '? ', '?', 'N/A', 'n.a.', '-', 'missing', '.'), n, 0))::BIGINT AS n_sentinels
FROM (SELECT column_name, position, text, count(text) AS n FROM event_cells GROUP BY ALL)
GROUP BY column_name, position
