-- uses: interpret_multimedia
SELECT identifier,
    lower(regexp_replace(split_part(regexp_extract(identifier, '://([^/?#]*)', 1), '@', -1),
        ':[^\]]*$', '')) AS host,
    count(*) AS records, count(DISTINCT dataset_key) AS datasets,
    count(DISTINCT license) AS licenses,
    count(*) - count(license) AS unlicensed, min(id) AS first_id
FROM interpret_multimedia JOIN kept_records USING (id)
WHERE item_no > 0
GROUP BY identifier
HAVING count(*) > 1
