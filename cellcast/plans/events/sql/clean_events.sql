-- uses: uncapped_events
SELECT *, least(best::DOUBLE, (SELECT quantile_cont(best::DOUBLE, 0.99) FROM uncapped_events)) AS best_w
FROM uncapped_events
