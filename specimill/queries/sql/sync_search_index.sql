-- uses: apply_revisions_to_index
SELECT id, 'index' AS action, dataset_key, basis_of_record, date_start, media_items, issues
FROM apply_revisions_to_index
SEMI JOIN (FROM revised_records EXCEPT FROM harvested_records) changed USING (id)
UNION ALL BY NAME
SELECT id, 'delete' AS action FROM harvested_records ANTI JOIN kept_records USING (id)
