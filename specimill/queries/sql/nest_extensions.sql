-- uses: media_rows, measurement_rows
SELECT id, dataset_key, coalesce(a.n, 0)::INT AS media_rows,
    coalesce(b.n, 0)::INT AS measurement_rows,
    a.text AS media, b.text AS measurements
FROM occurrences
LEFT JOIN (
    SELECT id, count(*) AS n, string_agg(
        concat_ws('|', media_identifier, media_format, title, creator, license),
        E'\n' ORDER BY row_no
    ) AS text
    FROM media_rows GROUP BY id
) a USING (id)
LEFT JOIN (
    SELECT id, count(*) AS n, string_agg(
        concat_ws('|', measurement_type, measurement_value, measurement_unit, measurement_method,
            measurement_determined_date), E'\n' ORDER BY row_no
    ) AS text
    FROM measurement_rows GROUP BY id
) b USING (id)
