-- uses: dense_month_panel
SELECT month, cell_id, deaths, events FROM dense_month_panel
