-- uses: identified_rows
SELECT *, count(*) OVER (PARTITION BY id) AS variants
FROM (
    SELECT * EXCLUDE (harvested_at), count(*) AS copies,
        min(harvested_at) AS first_harvested_at, max(harvested_at) AS last_harvested_at
    FROM identified_rows
    GROUP BY ALL
)
