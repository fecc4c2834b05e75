-- uses: record_numbers
SELECT id, unnest([0, 1, 2, 3, 4]) AS variant, unnest([a, -a, a, -a, b]) + 0.0 AS y,
    unnest([b, b, -b, -b, a]) + 0.0 AS x,
    unnest([
        NULL, 'LATITUDE_NEGATED', 'LONGITUDE_NEGATED', 'LATITUDE_NEGATED,LONGITUDE_NEGATED',
        'COORDINATE_SWAPPED'
    ]) AS repair
FROM (SELECT id, decimal_latitude AS a, decimal_longitude AS b FROM record_numbers)
WHERE a IS NOT NULL AND b IS NOT NULL
