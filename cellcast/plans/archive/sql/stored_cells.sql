-- All 20,000 cells of every numbered frame and layer.
WITH files AS (
    SELECT split_part(file_name, '_', 1) AS kind, regexp_extract(file_name, '\d+')::BIGINT AS number,
           regexp_split_to_array(file_text, '\r?\n') AS lines
    FROM grid_files
    WHERE regexp_full_match(file_name, '(grid|layer)_(0|[1-9]\d*)\.csv')
), lines AS (
    SELECT kind, number, unnest(range(100))::INT AS grid_r, unnest(lines[:100]) AS line FROM files
), fields AS (
    SELECT kind, number, grid_r, unnest(range(200))::INT AS grid_c, unnest(string_split(line, ',')[:200]) AS field
    FROM lines
)
SELECT kind, number, grid_r, grid_c,
       if(regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(parsed), parsed, NULL)
           AS value
FROM (SELECT *, try_cast(trim(field) AS DOUBLE) AS parsed FROM fields)
