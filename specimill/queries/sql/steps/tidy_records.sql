-- uses: kept_records
SELECT id, dataset_key, nullif(trim(COLUMNS(* EXCLUDE (id, dataset_key)), E' \t\r\n'), '')
FROM kept_records
