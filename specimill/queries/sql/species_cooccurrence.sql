-- uses: mapped_species
WITH presence AS (
    SELECT *, count(*) OVER (PARTITION BY species_key) AS visits
    FROM (
        SELECT DISTINCT dense_rank()
            OVER (ORDER BY dataset_key, record_day, latitude, longitude) AS visit, species_key
        FROM mapped_species WHERE record_day IS NOT NULL
    )
)
SELECT a.species_key AS species_a, b.species_key AS species_b, count(*) AS shared_visits,
    a.visits AS visits_a, b.visits AS visits_b,
    count(*) / (a.visits + b.visits - count(*)) AS jaccard,
    count(*) * (SELECT max(visit) FROM presence) / (a.visits * b.visits) AS lift
FROM presence a JOIN presence b ON a.visit = b.visit AND a.species_key < b.species_key
GROUP BY a.species_key, b.species_key, a.visits, b.visits
HAVING count(*) >= 2
