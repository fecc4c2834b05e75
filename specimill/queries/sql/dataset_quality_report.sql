-- uses: interpreted_occurrences
SELECT dataset_key, input_rows, blank_id_rows,
    coalesce(conflicting_rows, 0)::BIGINT AS conflicting_rows,
    coalesce(extra_copies, 0)::BIGINT AS extra_copies, count(id) AS records,
    count(year) AS with_year,
    count(*) FILTER (mappable) AS mappable, count(species_key) AS with_species,
    count(DISTINCT species_key) AS species, count(*) FILTER (issues <> '') AS with_issues,
    avg((issues = '')::INT) AS clean_share
FROM (
    SELECT dataset_key, count(*) AS input_rows,
        count(*) FILTER (trim(coalesce(id, ''), E' \t\r\n') = '') AS blank_id_rows
    FROM occurrences GROUP BY ALL
)
LEFT JOIN (
    SELECT dataset_key, sum(copies) FILTER (variants > 1) AS conflicting_rows,
        sum(copies - 1) FILTER (variants = 1) AS extra_copies
    FROM record_variants GROUP BY ALL
) USING (dataset_key)
LEFT JOIN interpreted_occurrences USING (dataset_key)
GROUP BY ALL
