-- uses: grid_series_scan
WITH splits AS (
    SELECT number AS frame,
           if(row_number() OVER (ORDER BY number) <= count(*) OVER () * 349 // 433, 'train', 'test') AS split
    FROM (SELECT DISTINCT number FROM stored_cells WHERE kind = 'grid')
)
SELECT frame, split, grid_r, grid_c, value::FLOAT / 3::FLOAT AS scaled FROM grid_series_scan JOIN splits USING (frame)
