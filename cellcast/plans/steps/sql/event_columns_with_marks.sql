-- uses: event_table_profile
SELECT column_name, n_sentinels > 0 AS has_sentinel FROM event_table_profile
