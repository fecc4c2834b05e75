-- uses: winning_revisions
SELECT * EXCLUDE (revision_key, revised_at, withdrawn) FROM winning_revisions WHERE NOT withdrawn
