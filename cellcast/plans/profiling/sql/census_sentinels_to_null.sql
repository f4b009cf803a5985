SELECT * EXCLUDE (marks) REPLACE (
           if(workclass IN marks, NULL, workclass) AS workclass,
           if(marital_status IN marks, NULL, marital_status) AS marital_status,
           if(occupation IN marks, NULL, occupation) AS occupation,
           if(sex IN marks, NULL, sex) AS sex,
           if(income IN marks, NULL, income) AS income,
           if(isnan(capital_gain), NULL, capital_gain) AS capital_gain,
           if(isnan(hours_per_week), NULL, hours_per_week) AS hours_per_week),
       len([cell FOR cell IN [r.workclass, r.marital_status, r.occupation, r.sex, r.income] IF cell IN marks])::INT
           AS n_replaced
FROM (SELECT *, [' ?', '? ', '?', 'N/A', 'n.a.', '-', 'missing', '.'] AS marks FROM census_records) r
