-- uses: class_balance
SELECT artifact, split, label, if(split = 'train' AND artifact <> 'panel', rarest, n_rows) AS n_rows
FROM (
    SELECT *, min(n_rows) OVER (PARTITION BY split) AS rarest,
           unnest(['panel', 'features', 'labels', 'scores', 'embedding']) AS artifact
    FROM class_balance
)
