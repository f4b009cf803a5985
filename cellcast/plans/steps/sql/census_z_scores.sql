SELECT record_id, income,
       (COLUMNS('^(age|education_num|capital_gain|hours_per_week)$')
        - avg(COLUMNS('^(age|education_num|capital_gain|hours_per_week)$')) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS('^(age|education_num|capital_gain|hours_per_week)$')) OVER (), 0), 1)
           AS 'z_\1'
FROM census_records
WHERE income IS NOT NULL AND isfinite(age + education_num + capital_gain + hours_per_week)
