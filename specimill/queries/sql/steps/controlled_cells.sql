-- uses: tidy_records
SELECT id, dataset_key, column_name, c.term, c.spelling, c.folded, min(concept) AS concept
FROM (
    SELECT *, regexp_replace(upper(spelling), '[^\p{L}\p{Nd}]', '', 'g') AS folded
    FROM (
        SELECT id, dataset_key,
            unnest(['basis_of_record', 'sex', 'life_stage', 'establishment_means', 'type_status'])
                AS column_name,
            unnest(['basisOfRecord', 'sex', 'lifeStage', 'establishmentMeans', 'typeStatus'])
                AS term,
            unnest([basis_of_record, sex, life_stage, establishment_means, type_status]) AS spelling
        FROM tidy_records
    )
    WHERE spelling IS NOT NULL
) c
LEFT JOIN vocabularies v
    ON v.term = c.term AND regexp_replace(upper(v.spelling), '[^\p{L}\p{Nd}]', '', 'g') = c.folded
GROUP BY ALL
