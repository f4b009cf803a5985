-- uses: uncapped_events
SELECT *, least(best::DOUBLE, cap) AS best_w
FROM (
    SELECT *, (SELECT quantile_cont(best::DOUBLE, 0.99) FROM uncapped_events WHERE date_start < '2022-01-01') AS cap
    FROM uncapped_events
)
