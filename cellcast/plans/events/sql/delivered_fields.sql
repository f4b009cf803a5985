-- Every field of every non-empty line, found by reading each file as fields with their terminators.
WITH tokens AS (
    SELECT file_name, unnest(list) AS token, generate_subscripts(list, 1) AS place
    FROM (
        SELECT file_name, regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', '') || chr(10),
                                             '("[^"]*")*[^,\n]*[,\n]') AS list
        FROM event_files
    )
), lines AS (
    SELECT file_name, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (token[-1] = chr(10)) OVER (
               PARTITION BY file_name ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), records AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, line) AS width FROM lines QUALIFY width > 1 OR raw <> ''
)
SELECT file_name, dense_rank() OVER (PARTITION BY file_name ORDER BY line) - 1 AS record, width,
       row_number() OVER (PARTITION BY file_name, line ORDER BY place) AS field,
       if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS text
FROM records
