-- uses: full_panel, panel_feature_list
-- One row per panel row and feature.
SELECT month, cell AS cell_id, split, label, eventful, feature, value
FROM (SELECT month, cell_id AS cell, split, label, events > 0 AS eventful,
             COLUMNS(* EXCLUDE (month, split, label, lat_mean, lon_mean))::DOUBLE
      FROM full_panel)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (month, cell, split, label, eventful))))
