-- uses: stencil_train_values
WITH joint AS (
    SELECT position, target,
           CASE WHEN value IS NULL THEN -1 WHEN position <= 5 THEN value
               ELSE least(14, floor(15 * value)) END AS category,
           sum(n) AS n
    FROM stencil_train_values
    GROUP BY ALL
), margins AS (
    SELECT *, sum(n) OVER (PARTITION BY position) AS total, sum(n) OVER (PARTITION BY position, category) AS n_x,
           sum(n) OVER (PARTITION BY position, target) AS n_y
    FROM joint
), scores AS (
    SELECT feature, position, count(DISTINCT category)::INT AS n_categories,
           coalesce(sum(n / total * ln(n * total / (n_x * n_y))), 0) AS mutual_info
    FROM stencil_column_list LEFT JOIN margins USING (position)
    WHERE position <= 7
    GROUP BY ALL
)
SELECT feature, n_categories, mutual_info,
       row_number() OVER (ORDER BY printf('%.8e', mutual_info)::DOUBLE DESC NULLS LAST, position DESC)::INT AS rank
FROM scores
