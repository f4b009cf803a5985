-- uses: full_panel
SELECT *, lead(label) OVER (PARTITION BY cell_id, split ORDER BY month) AS next_label
FROM full_panel
QUALIFY next_label IS NOT NULL
