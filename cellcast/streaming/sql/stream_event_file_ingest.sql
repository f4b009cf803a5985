-- uses: event_csv_ingest
SELECT file_name, count(*) AS n_rows, count(DISTINCT event_id) AS n_event_ids,
       count(latitude + longitude) AS n_located, sum(best)::BIGINT AS best_sum
FROM event_csv_ingest
GROUP BY file_name
