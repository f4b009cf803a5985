-- uses: judged_events, clean_events
SELECT (SELECT count(*) FROM conflict_events) AS rows_in,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicates,
       count(*) FILTER (NOT on_globe) AS bad_coordinates,
       count(*) FILTER (on_globe AND start_day IS NULL) AS missing_start,
       count(*) FILTER (kept) AS rows_out,
       count(*) FILTER (kept AND end_day IS NULL) AS end_filled,
       count(*) FILTER (kept AND coalesce(best, -1) < 0) AS best_filled,
       count(*) FILTER (kept AND coalesce(deaths_civilians, -1) < 0) AS civilians_filled,
       (SELECT quantile_cont(best::DOUBLE, 0.99) FROM clean_events) AS cap,
       (SELECT count(*) FROM clean_events WHERE best > best_w) AS rows_capped
FROM (SELECT *, on_globe AND start_day IS NOT NULL AS kept FROM judged_events)
