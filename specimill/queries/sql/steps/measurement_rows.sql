SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY measurement_type, measurement_value, measurement_unit, measurement_method,
        measurement_determined_date
) AS row_no
FROM (SELECT coreid AS id, coalesce(COLUMNS(* EXCLUDE (coreid, harvested_at)), '')
    FROM measurements)
WHERE trim(id, E' \t\r\n') <> ''
