-- uses: tidy_records
SELECT dataset_key, column_name, count(*) AS records, count(value) AS filled,
    count(value) / count(*) AS filled_share, count(DISTINCT value) AS distinct_values,
    coalesce(max(length(value)), 0)::INT AS max_length
FROM tidy_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id,
    dataset_key))))
GROUP BY ALL
