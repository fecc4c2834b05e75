-- uses: tidy_records
SELECT id, CASE
    WHEN regexp_full_match(COLUMNS('^decimal_|_meters$'),
        '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(COLUMNS('^decimal_|_meters$') AS DOUBLE))
    THEN try_cast(COLUMNS('^decimal_|_meters$') AS DOUBLE) + 0.0
END
FROM tidy_records
