-- uses: forecast_panel, panel_feature_list
WITH classes AS (
    SELECT count(*) / sum(count(*)) OVER () AS share,
           sum(COLUMNS(* EXCLUDE (month, split, label, next_label, lat_mean, lon_mean)))::DOUBLE
    FROM forecast_panel
    WHERE split = 'train'
    GROUP BY next_label
), terms AS (
    SELECT feature, observed, nullif(share * sum(observed) OVER (PARTITION BY feature), 0) AS expected
    FROM classes UNPIVOT (observed FOR feature IN (COLUMNS(* EXCLUDE (share))))
), scores AS (
    SELECT feature, position, sum((observed - expected) ** 2 / expected) AS chi2
    FROM panel_feature_list LEFT JOIN terms USING (feature)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY printf('%.8e', chi2)::DOUBLE DESC NULLS LAST, position DESC)::INT AS rank
    FROM scores
)
SELECT *, rank <= 5 AS selected,
       if(rank <= 5, count(*) FILTER (rank <= 5) OVER (ORDER BY position), NULL)::INT AS output_position
FROM ranked
