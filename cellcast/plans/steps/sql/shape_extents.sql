-- uses: event_country_lookup
WITH shapes AS (SELECT *, flatten(rings) AS corners FROM country_shapes)
SELECT shape_id, country_code, country_name, coalesce(len(rings), 0)::INT AS n_rings,
       array_to_string(list_transform(rings, lambda ring: '(' || array_to_string(
           list_transform(ring, lambda corner: corner.x::DECIMAL(18, 9) || ' ' || corner.y::DECIMAL(18, 9)), ', '
       ) || ')'), ', ') AS rings,
       list_min(list_transform(corners, lambda corner: corner.x)) AS west,
       list_max(list_transform(corners, lambda corner: corner.x)) AS east,
       list_min(list_transform(corners, lambda corner: corner.y)) AS south,
       list_max(list_transform(corners, lambda corner: corner.y)) AS north,
       (SELECT count(*) FROM event_country_lookup e WHERE e.shape_id = s.shape_id) AS n_events
FROM shapes s
