-- uses: controlled_cells
SELECT *, (row_number() OVER ranked)::INT AS priority,
    sum(records) OVER ranked / sum(records) OVER (PARTITION BY term) AS cumulative_share
FROM (
    SELECT term, folded, count(*) AS records, count(DISTINCT dataset_key) AS datasets,
        first(spelling ORDER BY uses DESC, spelling) AS commonest_spelling
    FROM (SELECT *, count(*) OVER (PARTITION BY term, spelling) AS uses FROM controlled_cells)
    WHERE concept IS NULL
    GROUP BY ALL
)
WINDOW ranked AS (PARTITION BY term ORDER BY records DESC, folded)
