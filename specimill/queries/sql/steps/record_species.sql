-- uses: interpret_taxonomy
SELECT id, CASE taxon_rank WHEN 'SPECIES' THEN b.taxon_key WHEN 'SUBSPECIES'
    THEN parent_key END AS species_key
FROM interpret_taxonomy t JOIN backbone b ON b.taxon_key = t.accepted_key
WHERE species_key IS NOT NULL
