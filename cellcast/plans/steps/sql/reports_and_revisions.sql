SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude)
FROM (FROM conflict_events UNION ALL BY NAME FROM event_revisions)
