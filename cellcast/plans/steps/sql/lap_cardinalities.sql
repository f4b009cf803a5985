SELECT * FROM (SELECT count(DISTINCT COLUMNS(*)) FROM race_laps) UNPIVOT (n_distinct FOR column_name IN (COLUMNS(*)))
