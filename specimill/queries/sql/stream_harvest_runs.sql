WITH marked AS (
    SELECT id, dataset_key, harvested_at,
        harvested_at > lag(harvested_at) OVER (PARTITION BY dataset_key ORDER BY harvested_at)
            + INTERVAL 30 MINUTE AS after_gap
    FROM occurrences
)
SELECT dataset_key, min(harvested_at) AS started_at, max(harvested_at) AS ended_at,
    count(*) AS input_rows,
    count(*) FILTER (trim(coalesce(id, ''), E' \t\r\n') = '') AS blank_id_rows
FROM (SELECT *, count(*) FILTER (after_gap)
    OVER (PARTITION BY dataset_key ORDER BY harvested_at) AS run FROM marked)
GROUP BY dataset_key, run
