-- uses: record_variants, identified_revisions
WITH events AS (
    SELECT false AS withdrawn, first_harvested_at AS revised_at,
        * EXCLUDE (copies, variants, first_harvested_at, last_harvested_at)
    FROM record_variants WHERE variants = 1
    UNION ALL BY NAME
    SELECT * FROM identified_revisions
), states AS (
    SELECT id, revision_key, revised_at, withdrawn, scientific_name,
        if(withdrawn, NULL, [UNPACK(COLUMNS(* EXCLUDE (revision_key, revised_at))::VARCHAR)])
            AS state,
        row_number() OVER (PARTITION BY id ORDER BY revision_key IS NOT NULL, revised_at,
            revision_key) AS place
    FROM events
), changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT
    FROM lag(state) OVER (PARTITION BY id ORDER BY place)
)
SELECT id, (count(*) FILTER (NOT withdrawn) OVER in_order)::INT AS version, revision_key,
    revised_at AS valid_from, lead(revised_at) OVER in_order AS valid_to, scientific_name
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY place)
QUALIFY NOT withdrawn
