-- uses: contained_points
SELECT id, p.y AS latitude, p.x AS longitude, count(country_code)::INT AS countries,
    min(country_code) AS country_code
FROM point_variants p LEFT JOIN contained_points USING (id, variant)
WHERE variant = 0 AND abs(p.y) <= 90 AND abs(p.x) <= 180
GROUP BY ALL
