-- uses: neighbour_levels
WITH counts AS (
    SELECT direction, center AS center_level, neighbour_level, count(*) AS n
    FROM neighbour_levels UNPIVOT (neighbour_level FOR direction IN (north, south, east, west))
    GROUP BY ALL
), filled AS (
    SELECT direction, center_level, neighbour_level, coalesce(n, 0) AS n
    FROM (SELECT unnest(['north', 'south', 'east', 'west']) AS direction,
                 (range // 4)::INT AS center_level, (range % 4)::INT AS neighbour_level
          FROM range(16))
    LEFT JOIN counts USING (direction, center_level, neighbour_level)
)
SELECT *, sum(n) OVER (PARTITION BY direction, center_level) * sum(n) OVER (PARTITION BY direction, neighbour_level)
          / nullif(sum(n) OVER (PARTITION BY direction), 0) AS expected
FROM filled
