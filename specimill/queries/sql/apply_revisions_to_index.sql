-- uses: current_records as kept_records, archive_to_index_core
SELECT id, w.revision_key, r.dataset_key, c.basis_of_record, c.date_start, c.media_items, c.issues
FROM archive_to_index_core c
JOIN kept_records r USING (id)
LEFT JOIN winning_revisions w USING (id)
