-- uses: full_panel
SELECT split, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM full_panel
GROUP BY split, label
