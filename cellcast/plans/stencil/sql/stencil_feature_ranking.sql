-- uses: kendall_matrix, chi2_scores, mutual_info_scores
SELECT feature, position, tau AS tau_target, strong, chi2, coalesce(c.rank <= 5, false) AS chi2_selected,
       mutual_info, m.rank <= 10 AS mi_selected
FROM stencil_column_list
JOIN mutual_info_scores m USING (feature)
LEFT JOIN chi2_scores c USING (feature)
JOIN kendall_matrix ON column_a = feature AND column_b = 'target'
