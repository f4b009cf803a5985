-- uses: layer_cells_as_numbers
SELECT * FROM layer_cells_as_numbers WHERE value IS NOT NULL
