-- uses: mapped_species
SELECT species_key, floor(latitude * 4)::INT AS cell_y, floor(longitude * 4)::INT AS cell_x, id,
    latitude, longitude, count(*) OVER (PARTITION BY species_key, cell_y, cell_x) AS records
FROM mapped_species
QUALIFY row_number() OVER (
    PARTITION BY species_key, cell_y, cell_x ORDER BY uncertainty_m NULLS LAST,
    year DESC NULLS LAST, id
) = 1
