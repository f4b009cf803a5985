-- uses: event_cell_assignment
SELECT month_end AS month, count(*) AS n_reports FROM event_cell_assignment GROUP BY ALL
