SELECT * FROM (
    SELECT 'best' AS measure, best::DOUBLE AS v FROM conflict_events
    UNION ALL SELECT 'age', age FROM census_records
    UNION ALL SELECT 'capital_gain', capital_gain FROM census_records
    UNION ALL SELECT 'hours_per_week', hours_per_week FROM census_records
    UNION ALL SELECT 'speed', speed FROM race_telemetry
)
WHERE isfinite(v)
