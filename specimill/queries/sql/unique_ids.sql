-- uses: record_variants
SELECT id, dataset_key, scientific_name, event_date, locality, copies, first_harvested_at
FROM record_variants
WHERE variants = 1
