-- uses: full_panel
SELECT month, cell_id, deaths, label FROM full_panel WHERE events > 0
