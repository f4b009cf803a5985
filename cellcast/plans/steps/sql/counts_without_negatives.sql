SELECT event_id, if(best < 0, NULL, best) AS best, if(deaths_civilians < 0, NULL, deaths_civilians) AS deaths_civilians
FROM conflict_events
