-- uses: date_spans, measurement_rows
WITH typed AS (
    SELECT id, row_no, measurement_type AS type, measurement_value AS value,
        measurement_unit AS unit,
        if(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(value AS DOUBLE)), try_cast(value AS DOUBLE), NULL) AS value_num,
        measurement_method AS method, date_start AS determined_date,
        type IS NOT NULL AND value IS NOT NULL AS complete,
        CASE
            WHEN NOT complete THEN 'MEASUREMENT_INCOMPLETE'
            WHEN measurement_determined_date IS NOT NULL AND date_start IS NULL
                THEN 'MEASUREMENT_DATE_INVALID'
        END AS issue
    FROM (SELECT id, row_no, nullif(trim(COLUMNS('^measurement'), E' \t\r\n'), '')
        FROM measurement_rows)
    LEFT JOIN date_spans ON text = measurement_determined_date
)
SELECT id, coalesce(item_no, 0)::INT AS item_no, type, value, unit, value_num, method,
    determined_date,
    coalesce(codes, '') AS issues
FROM kept_records
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_no) AS item_no FROM typed
    WHERE complete
) USING (id)
LEFT JOIN (SELECT id, string_agg(DISTINCT issue, ',' ORDER BY issue) AS codes FROM typed
    GROUP BY id) USING (id)
