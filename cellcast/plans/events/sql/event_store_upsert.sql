-- uses: winning_revisions
SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude)
FROM (
    SELECT * EXCLUDE (revised_at, withdrawn) FROM winning_revisions WHERE NOT withdrawn
    UNION ALL BY NAME
    SELECT * EXCLUDE (reported_at) FROM conflict_events ANTI JOIN event_revisions USING (event_id)
)
