-- uses: panel_values
SELECT feature, position, count(train) AS n_train, avg(train) AS mean,
       if(min(train) = max(train), 1, stddev_pop(train)) AS scale, avg(value) FILTER (split = 'test') AS test_mean
FROM panel_feature_list
LEFT JOIN (SELECT *, if(split = 'train', value, NULL) AS train FROM panel_values) USING (feature)
GROUP BY feature, position
