-- uses: interpreted_occurrences
SELECT country_code, species_key, canonical_name AS species_name, count(*) AS records,
    count(DISTINCT dataset_key) AS datasets, min(year) AS first_year, max(year) AS last_year,
    first(id ORDER BY year, id) FILTER (year IS NOT NULL) AS first_id,
    count(*) OVER (PARTITION BY species_key) = 1 AS only_here
FROM interpreted_occurrences LEFT JOIN backbone ON taxon_key = species_key
WHERE country_code IS NOT NULL AND species_key IS NOT NULL
    AND NOT contains(issues, 'COUNTRY_MISMATCH')
GROUP BY country_code, species_key, canonical_name
