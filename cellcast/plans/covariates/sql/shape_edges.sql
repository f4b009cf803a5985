-- The edges from a to b of every shape with a code; ring 1 is the outline.
SELECT shape_id, ring, unnest(points) AS a, unnest(points[2:] || points[:1]) AS b
FROM (
    SELECT shape_id, unnest(rings) AS points, generate_subscripts(rings, 1) AS ring
    FROM country_shapes
    WHERE country_code IS NOT NULL
)
