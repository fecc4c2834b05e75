-- uses: every_row as kept_records, interpret_basic, interpret_temporal
SELECT dataset_key, date_trunc('hour', harvested_at) AS hour_start, count(*) AS input_rows,
    count(*) FILTER (trim(coalesce(r.id, ''), E' \t\r\n') = '') AS blank_id_rows,
    count(*) FILTER (b.issues <> '') AS basic_issue_rows,
    count(*) FILTER (t.issues <> '') AS temporal_issue_rows,
    avg((b.issues <> '' OR t.issues <> '')::INT) AS issue_share
FROM numbered_rows r
JOIN interpret_basic b ON b.id = row_no
JOIN interpret_temporal t ON t.id = row_no
GROUP BY ALL
