-- uses: mapped_species
SELECT cell_lat, cell_lon, sum(n)::BIGINT AS records, count(*) AS species,
    0 - sum(p * ln(p)) AS shannon,
    count(*) + count(*) FILTER (n = 1) * (count(*) FILTER (n = 1) - 1)
        / (2 * (count(*) FILTER (n = 2) + 1)) AS chao1,
    sum(1 / cells) AS endemism
FROM (
    SELECT *, n / sum(n) OVER (PARTITION BY cell_lat, cell_lon) AS p,
        count(*) OVER (PARTITION BY species_key) AS cells
    FROM (
        SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, species_key,
            count(*) AS n
        FROM mapped_species GROUP BY ALL
    )
)
GROUP BY ALL
