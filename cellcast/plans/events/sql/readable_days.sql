-- Every date text that can be read, with its day.
SELECT text, try_cast(text[:10] AS DATE) AS day
FROM (
    SELECT unnest([date_start, date_end]) AS text FROM conflict_events
    UNION
    SELECT unnest([date_start, date_end]) FROM event_revisions
)
WHERE regexp_matches(text, '^\d{4}-\d{2}-\d{2}') AND year(day) BETWEEN 1678 AND 2261
