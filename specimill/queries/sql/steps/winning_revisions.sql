-- uses: identified_revisions
SELECT * FROM identified_revisions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC, revision_key DESC) = 1
