SELECT record_id, age, education_num, nullif(COLUMNS('workclass|marital_status|occupation|sex|income'), ''),
       if(isfinite(COLUMNS('capital_gain|hours_per_week')), COLUMNS('capital_gain|hours_per_week'), NULL)
FROM census_records
