-- uses: grid_cells
SELECT *, -89.1e0 + 1.8e0 * (99 - grid_r) AS latitude, -179.1e0 + 1.8e0 * grid_c AS longitude FROM grid_cells
