-- uses: interpret_taxonomy
WITH missed AS (
    SELECT canonical_name AS name, count(*) AS records, len(name) // 3 AS third
    FROM parse_scientific_names JOIN interpret_taxonomy USING (id)
    WHERE name_words > 1 AND match_type IN ('NONE', 'HIGHER_RANK')
    GROUP BY canonical_name
), thirds AS MATERIALIZED (
    SELECT name, records, unnest([name[:third], name[third + 1:2 * third], name[2 * third + 1:]])
        AS part
    FROM missed
), candidates AS (
    -- Two edits leave one third of a name intact.
    SELECT DISTINCT name, records, taxon_key, canonical_name AS suggested_name
    FROM (SELECT *, len(name) + unnest([-2, -1, 0, 1, 2]) AS size FROM thirds)
    JOIN backbone ON len(canonical_name) = size AND contains(canonical_name, part)
), measured AS (
    -- DuckDB counts bytes, so each wider letter of a pair gets a one-byte stand-in.
    SELECT *, list_distinct(regexp_extract_all(name || suggested_name, '[^[:ascii:]]')) AS letters,
        array_to_string(letters, '') AS wide,
        array_to_string([chr(i::INT) FOR i IN range(1, len(letters) + 1)], '') AS narrow,
        levenshtein(translate(name, wide, narrow), translate(suggested_name, wide, narrow))::INT
            AS distance
    FROM candidates
)
SELECT name AS canonical_name,
    (row_number() OVER (PARTITION BY name ORDER BY distance, taxon_key))::INT AS suggestion_no,
    records, taxon_key, suggested_name, distance
FROM measured
WHERE distance <= 2
QUALIFY suggestion_no <= 3
