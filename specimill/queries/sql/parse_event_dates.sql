-- uses: date_spans
SELECT date_text, row_count, date_spans.* EXCLUDE (text)
FROM (SELECT trim(event_date, E' \t\r\n') AS date_text, count(*) AS row_count FROM occurrences
    GROUP BY 1)
LEFT JOIN date_spans ON text = date_text
WHERE date_text <> ''
