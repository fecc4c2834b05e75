-- uses: revised_records as kept_records, interpreted_occurrences
SELECT id, w.revision_key, o.basis_of_record, t.date_start, o.country_code, o.accepted_key, o.issues
FROM interpreted_occurrences o
JOIN interpret_temporal t USING (id)
JOIN winning_revisions w USING (id)
