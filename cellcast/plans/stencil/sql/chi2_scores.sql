-- uses: stencil_train_values
WITH terms AS (
    SELECT position, sum(value * n) AS observed,
           nullif(sum(n) / sum(sum(n)) OVER feature * sum(sum(value * n)) OVER feature, 0) AS expected
    FROM stencil_train_values
    GROUP BY position, target
    WINDOW feature AS (PARTITION BY position)
), scores AS (
    SELECT feature, position, coalesce(sum(observed), 0) AS total, sum((observed - expected) ** 2 / expected) AS chi2
    FROM stencil_column_list LEFT JOIN terms USING (position)
    WHERE position <= 5
    GROUP BY ALL
)
SELECT feature, total, chi2,
       row_number() OVER (ORDER BY printf('%.8e', chi2)::DOUBLE DESC NULLS LAST, position DESC)::INT AS rank
FROM scores
