-- uses: event_file_validation
WITH cells AS (
    SELECT file_name, record, name, text,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(trim(text) AS DOUBLE),
           NULL) AS number,
           if(number = floor(number), try_cast(trim(text) AS BIGINT), NULL) AS whole,
           text NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'null', 'NULL') AS given
    FROM delivered_fields
    JOIN delivered_headers USING (file_name, field)
    JOIN event_file_validation USING (file_name)
    WHERE status = 'ok' AND record > 0 AND width <= n_columns
)
SELECT file_name,
       max(whole) FILTER (name = 'event_id') AS event_id,
       max(text) FILTER (name = 'date_start' AND given) AS date_start,
       max(text) FILTER (name = 'date_end' AND given) AS date_end,
       max(number) FILTER (name = 'latitude' AND isfinite(number)) AS latitude,
       max(number) FILTER (name = 'longitude' AND isfinite(number)) AS longitude,
       max(text) FILTER (name = 'country' AND given) AS country,
       max(text) FILTER (name = 'region' AND given) AS region,
       max(text) FILTER (name = 'adm_1' AND given) AS adm_1,
       try_cast(max(whole) FILTER (name = 'type_of_violence') AS INT) AS type_of_violence,
       max(text) FILTER (name = 'side_a' AND given) AS side_a,
       max(text) FILTER (name = 'side_b' AND given) AS side_b,
       max(whole) FILTER (name = 'best') AS best,
       max(whole) FILTER (name = 'deaths_civilians') AS deaths_civilians,
       max(text) FILTER (name = 'source_note' AND given) AS source_note
FROM cells
GROUP BY file_name, record
