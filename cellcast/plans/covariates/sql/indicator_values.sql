-- The finite values, by year, of the last line of each indicator and code.
SELECT indicator_name, country_code, name[2:]::INT AS year, value
FROM (
    SELECT * FROM country_indicators
    QUALIFY line_id = max(line_id) OVER (PARTITION BY indicator_name, country_code)
) UNPIVOT (value FOR name IN (COLUMNS('^y\d{4}$')))
WHERE isfinite(value)
