-- uses: shares_by_overlap
SELECT month, grid_r, grid_c, round(sum(coalesce(share, 0)), 6) AS deaths FROM shares_by_overlap GROUP BY ALL
