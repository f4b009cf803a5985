SELECT record_id,
       (age - min(age) OVER ()) / coalesce(nullif(max(age) OVER () - min(age) OVER (), 0), 1) AS age_norm,
       (h - min(h) OVER ()) / coalesce(nullif(max(h) OVER () - min(h) OVER (), 0), 1) AS hours_norm
FROM (SELECT *, if(isfinite(hours_per_week), hours_per_week, NULL) AS h FROM census_records)
