-- uses: gap_free_series
WITH series AS (SELECT *, if(month < DATE '2022-01-01', 'train', 'test') AS split FROM gap_free_series)
SELECT this.month, this.cell_id, this.split, this.deaths, this.events, later.deaths AS next_deaths
FROM series this
JOIN series later ON (later.cell_id, later.split, later.month) = (this.cell_id, this.split, last_day(this.month + 1))
