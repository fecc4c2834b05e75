-- uses: controlled_cells
SELECT id, concepts['basis_of_record'] AS basis_of_record, concepts['sex'] AS sex,
    concepts['life_stage'] AS life_stage, concepts['establishment_means'] AS establishment_means,
    concepts['type_status'] AS type_status, counted AS individual_count,
    coalesce(array_to_string(list_sort(list_append(
        codes, if(counted IS NULL AND written IS NOT NULL, 'INDIVIDUAL_COUNT_INVALID', NULL)
    )), ','), '') AS issues
FROM (
    SELECT id, individual_count AS written,
        if(regexp_full_match(written, '[0-9]+'), try_cast(written AS INT), NULL) AS counted
    FROM tidy_records
)
LEFT JOIN (
    SELECT id, map_from_entries(list((column_name, concept))) AS concepts,
        list(upper(column_name) || '_INVALID') FILTER (concept IS NULL) AS codes
    FROM controlled_cells GROUP BY id
) USING (id)
