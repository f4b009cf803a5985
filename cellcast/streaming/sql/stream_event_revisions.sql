-- uses: winning_revisions
SELECT event_id, revision_id, revised_at, withdrawn, date_start, date_end,
       if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude, best,
       n_revisions
FROM winning_revisions
JOIN (SELECT event_id, count(DISTINCT revision_id) AS n_revisions FROM event_revisions GROUP BY event_id)
       USING (event_id)
