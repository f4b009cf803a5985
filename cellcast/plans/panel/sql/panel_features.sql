-- uses: full_panel
SELECT * EXCLUDE (split) FROM full_panel SEMI JOIN month_cell_aggregate USING (cell_id)
