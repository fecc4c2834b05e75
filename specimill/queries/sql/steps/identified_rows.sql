SELECT id, harvested_at, dataset_key, nullif(COLUMNS(* EXCLUDE (id, harvested_at, dataset_key)), '')
FROM occurrences
WHERE trim(id, E' \t\r\n') <> ''
