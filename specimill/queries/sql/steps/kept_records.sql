-- uses: record_variants
SELECT * EXCLUDE (copies, variants, first_harvested_at, last_harvested_at)
FROM record_variants
WHERE variants = 1
