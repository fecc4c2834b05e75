-- uses: date_spans
SELECT id, s.* EXCLUDE (text), concat_ws(',',
    if(event_date IS NOT NULL AND e.text IS NULL
        OR coalesce(event_year, event_month, event_day) IS NOT NULL AND s.text IS NULL,
        'DATE_INVALID', NULL),
    if(ltrim(event_year, '0') <> e.year::VARCHAR OR ltrim(event_month, '0') <> e.month::VARCHAR
        OR ltrim(event_day, '0') <> e.day::VARCHAR, 'DATE_MISMATCH', NULL),
    if(s.date_start < DATE '1600-01-01', 'DATE_UNLIKELY', NULL)
) AS issues
FROM tidy_records
LEFT JOIN date_spans e ON e.text = event_date
LEFT JOIN date_spans s ON s.text = coalesce(e.text, if(
    regexp_full_match(concat(event_year, ';', event_month, ';', event_day),
        '[0-9]+;(;|[0-9]+;[0-9]*)'),
    concat_ws('-', event_year, event_month, event_day), NULL
))
