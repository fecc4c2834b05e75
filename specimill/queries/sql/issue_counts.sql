-- uses: archive_to_index_measurements
SELECT dataset_key, issue, count(*) AS records, count(*) / min(in_dataset) AS share,
    sum(count(*)) OVER (PARTITION BY issue) / (SELECT count(*) FROM kept_records) AS overall_share,
    array_to_string(list_sort(list(id))[:3], '|') AS example_ids
FROM (SELECT id, unnest(regexp_extract_all(issues, '[^,]+')) AS issue
    FROM archive_to_index_measurements)
JOIN (SELECT id, dataset_key, count(*) OVER (PARTITION BY dataset_key) AS in_dataset
    FROM kept_records) USING (id)
GROUP BY dataset_key, issue
