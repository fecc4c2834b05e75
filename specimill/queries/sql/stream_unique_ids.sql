-- uses: record_variants
SELECT id, if(variants = 1, 'KEPT', 'CONFLICT') AS status, sum(copies)::BIGINT AS copies,
    min(first_harvested_at) AS first_harvested_at, max(last_harvested_at) AS last_harvested_at,
    if(variants = 1, min(scientific_name), NULL) AS scientific_name
FROM record_variants
GROUP BY id, variants
