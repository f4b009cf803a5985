SELECT record_id, (g - min(g) OVER ()) / coalesce(nullif(max(g) OVER () - min(g) OVER (), 0), 1) AS gain_log
FROM (SELECT *, ln(if(isfinite(capital_gain) AND capital_gain > 0, capital_gain, NULL)) AS g FROM census_records)
