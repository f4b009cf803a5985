-- uses: full_stencil_set
SELECT * FROM full_stencil_set WHERE center + north + south + east + west + target > 0
