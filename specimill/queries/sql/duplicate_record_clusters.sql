-- uses: mapped_species
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM mapped_species a JOIN mapped_species b USING (species_key, record_day)
    WHERE a.dataset_key <> b.dataset_key AND 2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2
    ))) <= 1
), reached AS (
    SELECT id, id AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT dataset_key) OVER (PARTITION BY cluster_id) AS datasets
FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) JOIN mapped_species USING (id)
