-- uses: interpret_basic, interpret_temporal, media_rows
SELECT id,
    concat_ws(',',
        if(b.id IS NULL, 'basic', NULL), if(m.id IS NULL, 'media', NULL),
        if(t.id IS NULL, 'temporal', NULL), if(v.id IS NULL, 'verbatim', NULL)
    ) AS defaulted,
    v.dataset_key, b.basis_of_record, b.sex, t.date_start, coalesce(m.n, 0)::INT AS media_rows,
    array_to_string(list_sort(regexp_extract_all(concat_ws(',', b.issues, t.issues), '[^,]+')), ',')
        AS issues
FROM kept_records v
FULL JOIN (FROM interpret_basic WHERE basis_of_record IS NOT NULL) b USING (id)
FULL JOIN (FROM interpret_temporal WHERE date_start IS NOT NULL) t USING (id)
FULL JOIN (SELECT id, count(*) AS n FROM media_rows GROUP BY id) m USING (id)
