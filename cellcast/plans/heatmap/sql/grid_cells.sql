SELECT (range // 200)::INT AS grid_r, (range % 200)::INT AS grid_c FROM range(20000)
