-- uses: archive_to_index_enriched, interpret_measurements
SELECT id, basis_of_record, date_start, country_code, accepted_key, media_items,
    max(item_no) AS measurement_items, count(value_num)::INT AS numeric_items,
    max(value_num) AS max_value_num, min(determined_date) AS first_determined,
    array_to_string(list_sort(regexp_extract_all(min(e.issues || ',' || m.issues), '[^,]+')), ',')
        AS issues
FROM archive_to_index_enriched e JOIN interpret_measurements m USING (id)
GROUP BY id, basis_of_record, date_start, country_code, accepted_key, media_items
