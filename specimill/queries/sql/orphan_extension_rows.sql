-- uses: kept_records
SELECT extension, id AS coreid,
    CASE
        WHEN id = '' THEN 'BLANK_ID'
        WHEN id IN (SELECT id FROM identified_rows) THEN 'CORE_DROPPED'
        ELSE 'NO_CORE'
    END AS reason,
    count(*) AS row_count, min(harvested_at) AS first_harvested_at
FROM (
    SELECT extension, if(trim(coreid, E' \t\r\n') <> '', coreid, '') AS id, harvested_at
    FROM (
        SELECT 'Multimedia' AS extension, coreid, harvested_at FROM multimedia
        UNION ALL
        SELECT 'MeasurementOrFact', coreid, harvested_at FROM measurements
    )
)
ANTI JOIN kept_records USING (id)
GROUP BY extension, id
