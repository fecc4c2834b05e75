SELECT * FROM backbone ANTI JOIN backbone_edits USING (taxon_key)
UNION ALL BY NAME
SELECT * EXCLUDE (withdrawn) FROM backbone_edits WHERE NOT withdrawn
