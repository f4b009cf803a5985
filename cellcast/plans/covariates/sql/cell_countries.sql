-- uses: shape_edges, cell_centres
WITH points AS (
    SELECT longitude AS x, latitude AS y FROM cell_centres
), rings AS (
    SELECT x, y, shape_id, ring,
           bool_or(x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
                   AND (b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x)) AS on_edge,
           count(*) FILTER ((a.y > y) <> (b.y > y) AND x < a.x + (y - a.y) / (b.y - a.y) * (b.x - a.x))
               % 2 = 1 AS inside
    FROM points
    JOIN shape_edges ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
    GROUP BY ALL
), matches AS (
    SELECT x AS longitude, y AS latitude, shape_id
    FROM rings
    GROUP BY ALL
    HAVING NOT bool_or(on_edge) AND bool_or(inside AND ring = 1) AND NOT bool_or(inside AND ring > 1)
)
SELECT grid_r, grid_c, latitude, longitude, min(country_code) AS country_code
FROM cell_centres
LEFT JOIN matches USING (longitude, latitude)
LEFT JOIN country_shapes USING (shape_id)
GROUP BY ALL
