-- uses: dense_levels
WITH strips AS (
    SELECT frame, month, grid_r, string_agg(level::VARCHAR, '' ORDER BY grid_c) AS digits FROM dense_levels GROUP BY ALL
), fives AS (
    SELECT frame, month, grid_r, grid_c, (digits[-2:] || digits || digits[:2])[grid_c + 1:grid_c + 5] AS five
    FROM (SELECT *, unnest(range(200))::INT AS grid_c FROM strips)
), blocks AS (
    SELECT month, grid_r, grid_c,
           lag(five, 2, '00000') OVER meridian || lag(five, 1, '00000') OVER meridian || five
           || lead(five, 1, '00000') OVER meridian || lead(five, 2, '00000') OVER meridian AS pattern,
           lead(five[3]::INT) OVER (PARTITION BY grid_r, grid_c ORDER BY frame) AS next_level
    FROM fives
    WINDOW meridian AS (PARTITION BY frame, grid_c ORDER BY grid_r)
    QUALIFY pattern <> repeat('0', 25)
)
SELECT month, grid_r, grid_c, pattern,
       list_sum(list_select(levels, [7, 8, 9, 12, 14, 17, 18, 19]))::INT AS ring1_sum,
       (list_sum(levels) - ring1_sum - levels[13])::INT AS ring2_sum,
       length(replace(pattern[:12] || pattern[14:], '0', ''))::INT AS active_neighbours, next_level
FROM (SELECT *, string_split(pattern, '')::INT[] AS levels FROM blocks)
