-- uses: interpret_location
WITH measured AS (
    SELECT id, country_code, x2 - x1 AS dx, y2 - y1 AS dy,
        if(dx = 0 AND dy = 0, 0, ((longitude - x1) * dx + (latitude - y1) * dy)
            / (dx * dx + dy * dy)) AS t,
        least(greatest(t, 0), 1) AS along,
        sqrt((x1 + along * dx - longitude) ** 2 + (y1 + along * dy - latitude) ** 2) AS distance
    FROM (FROM interpret_location WHERE contains(issues, 'COUNTRY_MISMATCH'))
    LEFT JOIN boundary_edges USING (country_code)
)
SELECT id, m.country_code, g.country_code AS found_in,
    if(min(distance) < 1e-9, 0, min(distance)) AS distance_degrees
FROM measured m JOIN reverse_geocode g USING (id)
GROUP BY ALL
