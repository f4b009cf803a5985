-- uses: event_cell_assignment
SELECT cell_id, count(*) AS n_reports FROM event_cell_assignment GROUP BY ALL
