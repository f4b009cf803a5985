-- uses: delivered_headers
WITH headers AS (
    SELECT file_name, count(name)::INT AS n_columns, count(DISTINCT name) AS n_names, list(name) AS names
    FROM event_files LEFT JOIN delivered_headers USING (file_name)
    GROUP BY file_name
), checked AS (
    SELECT *, nullif(array_to_string([
        name FOR name IN ['best', 'date_start', 'deaths_civilians', 'latitude', 'longitude']
        IF NOT list_contains(names, name)], ','), '') AS missing
    FROM headers
)
SELECT file_name,
       CASE WHEN n_columns = 0 THEN 'empty' WHEN n_names < n_columns THEN 'repeated_columns'
            WHEN missing IS NOT NULL THEN 'missing_columns' ELSE 'ok' END AS status,
       missing, n_columns, count(width) AS n_records,
       count(*) FILTER (width < n_columns) AS n_short, count(*) FILTER (width > n_columns) AS n_long
FROM checked
LEFT JOIN (SELECT * FROM delivered_fields WHERE record > 0 AND field = 1) USING (file_name)
GROUP BY ALL
