WITH RECURSIVE walks AS (
    SELECT taxon_key AS origin, [taxon_key] AS seen, accepted_key AS onward, canonical_name AS name
    FROM backbone
    UNION ALL
    SELECT origin, seen || [taxon_key], accepted_key, canonical_name
    FROM walks JOIN backbone ON taxon_key = onward
    WHERE NOT list_contains(seen, onward)
), ends AS (
    SELECT *, onward = seen[-1] AS arrived FROM walks
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY len(seen) DESC) = 1
)
SELECT origin AS taxon_key,
    CASE
        WHEN arrived THEN if(len(seen) = 1, 'ACCEPTED', 'RESOLVED')
        ELSE if(list_contains(seen, onward), 'CYCLE', 'DANGLING')
    END AS status,
    if(arrived, onward, NULL) AS final_key, if(arrived, name, NULL) AS final_name,
    if(arrived, len(seen) - 1, NULL)::INT AS hops
FROM ends
