-- uses: interpreted_occurrences
SELECT * FROM interpreted_occurrences WHERE mappable AND species_key IS NOT NULL
