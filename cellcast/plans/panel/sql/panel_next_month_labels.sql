-- uses: forecast_panel
SELECT month, cell_id, split, deaths, label, next_label FROM forecast_panel WHERE label > 0 OR next_label > 0
