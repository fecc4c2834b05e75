SELECT DISTINCT revision_key, revised_at, withdrawn, id, dataset_key,
    nullif(COLUMNS(* EXCLUDE (revision_key, revised_at, withdrawn, id, dataset_key)), '')
FROM occurrence_revisions
WHERE trim(id, E' \t\r\n') <> ''
