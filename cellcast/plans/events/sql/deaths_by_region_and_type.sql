-- uses: clean_events
SELECT year(date_start)::INT AS year, region, type_of_violence, count(*) AS n_events, sum(best)::BIGINT AS deaths,
       sum(best_w) AS deaths_capped, sum(deaths_civilians)::BIGINT AS deaths_civilians,
       median(best::DOUBLE) AS median_deaths, max(best) AS max_deaths, count(DISTINCT country) AS n_countries
FROM clean_events
GROUP BY ALL
