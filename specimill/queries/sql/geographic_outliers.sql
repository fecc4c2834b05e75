-- uses: mapped_species
WITH spots AS (
    SELECT DISTINCT species_key, latitude, longitude FROM mapped_species
), nearest AS (
    SELECT species_key, a.latitude, a.longitude, count(*) + 1 AS places,
        min(2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.latitude - b.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(a.longitude - b.longitude) / 2) ** 2
    )))) AS nearest_km
    FROM spots a JOIN spots b USING (species_key)
    WHERE a.latitude <> b.latitude OR a.longitude <> b.longitude
    GROUP BY ALL
)
SELECT id, species_key, latitude, longitude, places, nearest_km
FROM mapped_species JOIN nearest USING (species_key, latitude, longitude)
WHERE places >= 10 AND nearest_km > 2000
