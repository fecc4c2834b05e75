SELECT id,
    count(*) FILTER (input = 1) AS core_rows, count(*) FILTER (input = 2) AS media_rows,
    count(*) FILTER (input = 3) AS measurement_rows, count(*) FILTER (input = 4) AS revision_rows,
    coalesce(string_agg(text, '|' ORDER BY text) FILTER (input = 1), '') AS names,
    coalesce(string_agg(text, '|' ORDER BY text) FILTER (input = 2), '') AS identifiers,
    coalesce(string_agg(text, '|' ORDER BY text) FILTER (input = 3), '') AS measured,
    coalesce(string_agg(number::VARCHAR, '|' ORDER BY number), '') AS revision_keys
FROM (
    SELECT 1 AS input, id, scientific_name AS text, NULL::BIGINT AS number FROM occurrences
    UNION ALL SELECT 2, coreid, media_identifier, NULL FROM multimedia
    UNION ALL SELECT 3, coreid, measurement_value, NULL FROM measurements
    UNION ALL SELECT 4, id, NULL, revision_key FROM occurrence_revisions
)
WHERE trim(id, E' \t\r\n') <> ''
GROUP BY id
