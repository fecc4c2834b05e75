-- uses: tidy_records
WITH texts AS (
    SELECT trim(event_date, E' \t\r\n') AS text FROM occurrences
    UNION SELECT event_date FROM tidy_records
    UNION SELECT concat_ws('-', event_year, event_month, event_day) FROM tidy_records
    UNION SELECT trim(measurement_determined_date, E' \t\r\n') FROM measurements
), sides AS (
    SELECT text, string_split(text, '/') AS parts, [
        regexp_extract(
            part, '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ][0-9].*)?)?)?$',
            ['y', 'm', 'd']
        ) FOR part IN parts
    ] AS periods
    FROM texts
), ends AS (
    SELECT text, len(parts) = 2 AS is_range, periods[1] AS a, CASE
        WHEN a['d'] <> '' AND regexp_full_match(parts[2], '[0-9]{1,2}')
            THEN {'y': a['y'], 'm': a['m'], 'd': parts[2]}
        ELSE periods[-1]
    END AS b
    FROM sides
    WHERE len(parts) <= 2
), spans AS (
    SELECT text,
        try(make_date(a.y::INT, coalesce(try_cast(a.m AS INT), 1),
            coalesce(try_cast(a.d AS INT), 1))) AS date_start,
        CASE
            WHEN b.d <> '' THEN try(make_date(b.y::INT, b.m::INT, b.d::INT))
            ELSE try(last_day(make_date(b.y::INT, coalesce(try_cast(b.m AS INT), 12), 1)))
        END AS date_end,
        CASE WHEN is_range THEN 'RANGE' WHEN a.d <> '' THEN 'DAY' WHEN a.m <> ''
            THEN 'MONTH' ELSE 'YEAR'
        END AS date_precision
    FROM ends
    WHERE a.y > '0000' AND b.y > '0000'
)
SELECT *,
    if(year(date_start) = year(date_end), year(date_start), NULL)::INT AS year,
    if(year IS NOT NULL AND month(date_start) = month(date_end), month(date_start), NULL)::INT
        AS month,
    if(date_start = date_end, day(date_start), NULL)::INT AS day
FROM spans
WHERE date_start <= date_end
