-- uses: event_country_lookup
SELECT country_code, count(*) AS n_events, sum(best)::BIGINT AS deaths
FROM uncapped_events
JOIN (SELECT DISTINCT latitude, longitude, country_code FROM event_country_lookup) USING (latitude, longitude)
GROUP BY ALL
