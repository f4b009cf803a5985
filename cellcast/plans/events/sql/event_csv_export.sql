SELECT * REPLACE (
    nullif(date_start, '') AS date_start, nullif(date_end, '') AS date_end,
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
    nullif(country, '') AS country, nullif(region, '') AS region, nullif(adm_1, '') AS adm_1,
    nullif(side_a, '') AS side_a, nullif(side_b, '') AS side_b, nullif(source_note, '') AS source_note
)
FROM conflict_events
