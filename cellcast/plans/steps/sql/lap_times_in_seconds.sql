SELECT lap_id, COLUMNS('(.*)_us') / 1e6 AS '\1_s' FROM race_laps
