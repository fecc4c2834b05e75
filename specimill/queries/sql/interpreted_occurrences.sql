-- uses: interpret_basic, interpret_temporal, interpret_location, interpret_place_details
-- uses: record_species
SELECT id, r.dataset_key, b.basis_of_record, b.individual_count, t.year, t.month,
    if(t.date_start = t.date_end, t.date_start, NULL) AS record_day,
    l.latitude, l.longitude, l.country_code, p.uncertainty_m, p.elevation_m,
    x.accepted_key, x.kingdom, x.family, s.species_key,
    l.latitude IS NOT NULL AND NOT regexp_matches(l.issues, 'COORDINATE_ZERO|COUNTRY_MISMATCH')
        AS mappable,
    array_to_string(list_sort(regexp_extract_all(
        concat_ws(',', b.issues, t.issues, l.issues, p.issues, x.issues), '[^,]+'
    )), ',') AS issues
FROM kept_records r
JOIN interpret_basic b USING (id)
JOIN interpret_temporal t USING (id)
JOIN interpret_location l USING (id)
JOIN interpret_place_details p USING (id)
JOIN interpret_taxonomy x USING (id)
LEFT JOIN record_species s USING (id)
