-- uses: uncapped_events
SELECT event_id, count(*) AS n_rows,
       count(DISTINCT (date_start, date_end, latitude, longitude, country, region, adm_1, type_of_violence,
                       side_a, side_b, best, deaths_civilians, source_note)) AS n_versions,
       min(best) AS best_min, max(best) AS best_max, (sum(best) - max(best))::BIGINT AS surplus_deaths,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM uncapped_events
GROUP BY event_id
HAVING count(*) > 1
