-- uses: full_stencil_set
SELECT * EXCLUDE (month) FROM full_stencil_set
