-- uses: interpreted_occurrences, interpret_multimedia, interpret_measurements
SELECT id, b.issues AS basic_issues, t.issues AS temporal_issues,
    array_to_string(list_sort(regexp_extract_all(l.issues || ',' || p.issues, '[^,]+')), ',')
        AS location_issues,
    x.issues AS taxon_issues, v.issues AS multimedia_issues, m.issues AS measurements_issues
FROM interpret_basic b
JOIN interpret_temporal t USING (id)
JOIN interpret_location l USING (id)
JOIN interpret_place_details p USING (id)
JOIN interpret_taxonomy x USING (id)
JOIN (SELECT DISTINCT id, issues FROM interpret_multimedia) v USING (id)
JOIN (SELECT DISTINCT id, issues FROM interpret_measurements) m USING (id)
