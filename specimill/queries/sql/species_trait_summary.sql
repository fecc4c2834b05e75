-- uses: interpret_basic, interpret_measurements, record_species
SELECT species_key, coalesce(sex, '') AS sex, lower(type) AS type, coalesce(unit, '') AS unit,
    count(*) AS items, count(DISTINCT id) AS records, min(value_num) AS min_value,
    max(value_num) AS max_value,
    avg(value_num) AS mean_value, median(value_num) AS median_value,
    stddev_samp(value_num) AS stddev_value
FROM interpret_measurements JOIN record_species USING (id) JOIN interpret_basic USING (id)
WHERE value_num IS NOT NULL
GROUP BY ALL
