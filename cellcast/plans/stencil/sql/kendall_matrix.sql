-- uses: stencil_train_values
WITH counts AS (
    SELECT a.position AS i, b.position AS j, a.value AS x, b.value AS y, sum(a.n) AS n
    FROM stencil_train_values a JOIN stencil_train_values b USING (pattern)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY ALL
), taus AS (
    SELECT i, j,
           sum(a.n * b.n * sign(a.x - b.x) * sign(a.y - b.y))
           / nullif(sqrt(sum(a.n * b.n * abs(sign(a.x - b.x))) * sum(a.n * b.n * abs(sign(a.y - b.y)))), 0) AS tau
    FROM counts a JOIN counts b USING (i, j)
    GROUP BY ALL
), pairs AS (
    SELECT i, j, coalesce(n, 0)::BIGINT AS n, if(i = j AND n > 0, 1, tau) AS tau
    FROM (SELECT range // 8 + 1 AS i, range % 8 + 1 AS j FROM range(64))
    LEFT JOIN taus USING (i, j)
    LEFT JOIN (SELECT i, j, sum(n) AS n FROM counts GROUP BY ALL) USING (i, j)
)
SELECT a.feature AS column_a, b.feature AS column_b, n, tau, coalesce(abs(tau) >= 0.65, false) AS strong
FROM pairs
JOIN stencil_column_list a ON a.position = i
JOIN stencil_column_list b ON b.position = j
