-- uses: every_row as kept_records, mapped_species
SELECT m.country_code, species_key, harvested_at AS first_harvested_at, r.id, r.dataset_key,
    count(*) OVER (PARTITION BY m.country_code, species_key) AS reports
FROM mapped_species m JOIN numbered_rows r ON row_no = m.id
WHERE m.country_code IS NOT NULL AND trim(r.id, E' \t\r\n') <> ''
QUALIFY row_number() OVER (PARTITION BY m.country_code, species_key ORDER BY harvested_at, r.id,
    r.dataset_key) = 1
