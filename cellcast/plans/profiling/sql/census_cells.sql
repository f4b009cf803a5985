-- One row per cell that is neither null nor NaN, as text, and one null row per column.
WITH columns AS (
    SELECT column_name, column_type, row_number() OVER ()::INT AS position FROM (DESCRIBE census_records)
)
SELECT column_name, position, column_type, if(column_type = 'DOUBLE' AND text = '-0.0', '0.0', text) AS text
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM census_records) ON COLUMNS(*) INTO NAME column_name VALUE text)
JOIN columns USING (column_name)
WHERE NOT (column_type = 'DOUBLE' AND text LIKE '%nan')
UNION ALL BY NAME
SELECT * FROM columns
