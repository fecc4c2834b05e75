-- uses: interpreted_occurrences
SELECT zoom::INT AS zoom,
    least(floor((longitude + 180) / (180 / 2 ** zoom)), 2 ** (zoom + 1) - 1)::INT AS x,
    least(floor((90 - latitude) / (180 / 2 ** zoom)), 2 ** zoom - 1)::INT AS y,
    count(*) AS records, count(DISTINCT species_key) AS species, min(year) AS first_year,
    max(year) AS last_year
FROM (SELECT *, unnest(range(11)) AS zoom FROM interpreted_occurrences WHERE mappable)
GROUP BY ALL
