-- uses: record_species
WITH RECURSIVE walks AS (
    SELECT taxon_key AS origin, [taxon_key] AS seen, parent_key AS onward, canonical_name AS names
    FROM backbone
    UNION ALL
    SELECT origin, seen || [taxon_key], parent_key, canonical_name || '|' || names
    FROM walks JOIN backbone ON taxon_key = onward
    WHERE NOT list_contains(seen, onward)
), counts AS (
    SELECT seen[-1] AS taxon_key, count(*) FILTER (len(seen) = 1) AS own_records,
        count(*) AS records,
        count(DISTINCT species_key) AS species
    FROM interpret_taxonomy JOIN walks ON origin = accepted_key LEFT JOIN record_species USING (id)
    GROUP BY 1
)
SELECT taxon_key, canonical_name, taxon_rank, (len(seen) - 1)::INT AS depth, names AS lineage,
    own_records, records, species
FROM counts JOIN backbone USING (taxon_key) JOIN walks ON origin = taxon_key
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY len(seen) DESC) = 1
