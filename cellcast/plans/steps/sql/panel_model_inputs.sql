-- uses: full_panel
SELECT * EXCLUDE (label, lat_mean, lon_mean, split) FROM full_panel
