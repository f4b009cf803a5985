-- uses: event_cell_assignment
SELECT row_north AS grid_r, grid_c, count(*) AS n_reports FROM event_cell_assignment GROUP BY ALL
