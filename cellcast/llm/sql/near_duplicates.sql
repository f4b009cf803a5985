WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda first: array_to_string(words[first:first + 4], ' ')
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes of_a ON of_a.doc_id = a
    JOIN sizes of_b ON of_b.doc_id = b
    WHERE 100 * common >= 75 * (of_a.n_shingles + of_b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
