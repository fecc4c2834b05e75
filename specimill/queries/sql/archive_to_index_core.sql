-- uses: interpret_basic, interpret_temporal, interpret_multimedia, measurement_rows
SELECT id, b.basis_of_record, b.individual_count, t.date_start, t.date_end, m.media_items,
    r.core_terms::INT AS core_terms, coalesce(e.extension_rows, 0)::INT AS extension_rows,
    array_to_string(list_sort(regexp_extract_all(
        concat_ws(',', b.issues, t.issues, m.issues), '[^,]+'
    )), ',') AS issues
FROM (SELECT id, list_count([UNPACK(COLUMNS(* EXCLUDE (id))::VARCHAR)]) AS core_terms
    FROM kept_records) r
JOIN interpret_basic b USING (id)
JOIN interpret_temporal t USING (id)
JOIN (SELECT id, issues, max(item_no) AS media_items FROM interpret_multimedia GROUP BY ALL) m
    USING (id)
LEFT JOIN (
    SELECT id, count(*) AS extension_rows
    FROM (SELECT id FROM media_rows UNION ALL SELECT id FROM measurement_rows)
    GROUP BY id
) e USING (id)
