-- uses: interpret_basic, record_collectors
SELECT id, 'id,basic,collectors,verbatim,issues' AS top_level_keys, basis_of_record,
    coalesce(string_agg(written, '|' ORDER BY place), '') AS collectors,
    count(written)::INT AS collector_count,
    array_to_string(list_sort(regexp_extract_all(
        concat_ws(',', min(issues), if(max(mentions) > 1, 'COLLECTOR_REPEATED', NULL)), '[^,]+'
    )), ',') AS issues
FROM interpret_basic LEFT JOIN record_collectors USING (id)
GROUP BY id, basis_of_record
