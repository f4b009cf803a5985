-- uses: census_profile_report
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INT AS rank
FROM (
    SELECT column_name, if(column_type = 'DOUBLE', printf('%.6f', try_cast(text AS DOUBLE)), text) AS value,
           count(*) AS n
    FROM census_cells JOIN census_profile_report USING (column_name)
    WHERE low_cardinality AND text IS NOT NULL
    GROUP BY ALL
)
