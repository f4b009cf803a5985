-- uses: census_cells
SELECT column_name, position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM census_records) AS n_rows, count(text) AS non_null, count(DISTINCT text) AS n_distinct,
       n_distinct < 20 AS low_cardinality, count(*) FILTER (marked) > 0 AS has_sentinel,
       count(*) FILTER (NOT marked) AS non_null_after
FROM (SELECT *, text IN (' ?', '? ', '?', 'N/A', 'n.a.', '-', 'missing', '.') AS marked FROM census_cells)
GROUP BY column_name, position, column_type
