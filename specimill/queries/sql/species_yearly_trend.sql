-- uses: interpret_temporal, record_species
WITH counts AS (
    SELECT species_key, year, count(*) AS n
    FROM interpret_temporal JOIN record_species USING (id)
    WHERE year BETWEEN 1980 AND 2024
    GROUP BY ALL
), shares AS (
    SELECT species_key, year, n, coalesce(n, 0) / sum(n) OVER (PARTITION BY year) AS share
    FROM (SELECT species_key, unnest((SELECT list(DISTINCT year) FROM counts)) AS year FROM counts
        GROUP BY 1)
    LEFT JOIN counts USING (species_key, year)
)
SELECT species_key, sum(n)::BIGINT AS records, count(n)::INT AS years_recorded,
    avg(share) AS mean_share,
    first(year ORDER BY share DESC, year) AS peak_year, regr_slope(share, year) AS slope
FROM shares
GROUP BY species_key
HAVING count(n) >= 5
