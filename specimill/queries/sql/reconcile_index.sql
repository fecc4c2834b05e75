-- uses: kept_records, revised_records
WITH cells AS (
    SELECT id, column_name, value
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '')
        FROM (FROM kept_records UNION ALL BY NAME FROM revised_records))
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), changed AS (
    SELECT id, string_split(regexp_replace(column_name, '^event_(year|month|day)$', '\1'), '_')
        AS words
    FROM cells
    GROUP BY id, column_name
    HAVING min(value) <> max(value)
), stale AS (
    SELECT id, string_agg(term, ',' ORDER BY term) AS changed_terms
    FROM (SELECT id, concat(words[1],
        array_to_string([upper(w[1]) || w[2:] FOR w IN words[2:]], '')) AS term FROM changed)
    GROUP BY id
)
SELECT w.id, CASE
        WHEN withdrawn THEN if(k.id IS NULL, NULL, 'EXTRA')
        WHEN k.id IS NULL THEN 'MISSING'
        WHEN changed_terms IS NOT NULL THEN 'STALE'
    END AS drift, revision_key, changed_terms
FROM winning_revisions w
LEFT JOIN kept_records k ON k.id = w.id
LEFT JOIN stale ON stale.id = w.id
WHERE drift IS NOT NULL
