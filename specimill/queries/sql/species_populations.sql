-- uses: mapped_species
WITH RECURSIVE occupied AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY species_key, y, x) AS cell
    FROM (
        SELECT species_key, floor(latitude * 2)::INT AS y,
            floor(if(longitude = 180, -180, longitude) * 2)::INT AS x,
            count(*) AS n, max(year) AS year
        FROM mapped_species GROUP BY ALL
    )
), links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM occupied a JOIN occupied b USING (species_key)
    WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 719)
), reached AS (
    SELECT cell, cell AS origin FROM occupied
    UNION
    SELECT other, origin FROM reached JOIN links USING (cell) WHERE origin < other
)
SELECT species_key, arg_min(y, cell) AS cell_y, arg_min(x, cell) AS cell_x, count(*) AS cells,
    sum(n)::BIGINT AS records, max(year) AS last_year,
    count(*) OVER (PARTITION BY species_key) AS populations
FROM occupied JOIN (SELECT cell, min(origin) AS patch FROM reached GROUP BY cell) USING (cell)
GROUP BY species_key, patch
