-- uses: kept_records as harvested_records, revised_records
SELECT * FROM harvested_records ANTI JOIN winning_revisions USING (id)
UNION ALL BY NAME
SELECT * FROM revised_records
