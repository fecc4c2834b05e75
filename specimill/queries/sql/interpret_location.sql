-- uses: reverse_geocode
WITH stated AS (
    SELECT id, n.decimal_latitude AS lat, n.decimal_longitude AS lon,
        coalesce(r.decimal_latitude, r.decimal_longitude) IS NOT NULL AS has_point,
        coalesce(r.country_code, r.country) IS NOT NULL AS has_country,
        if(
            r.country_code IS NULL,
            (SELECT min(b.country_code) FROM boundaries b
                WHERE lower(b.country_name) = lower(r.country)),
            (SELECT min(b.country_code) FROM boundaries b
                WHERE lower(b.country_code) = lower(r.country_code))
        ) AS declared
    FROM tidy_records r JOIN record_numbers n USING (id)
), judged AS (
    SELECT s.*, c.x, c.y, c.repair, CASE
        WHEN NOT has_point THEN 'absent'
        WHEN lat IS NULL OR lon IS NULL THEN 'COORDINATE_INVALID'
        WHEN lat = 0 AND lon = 0 THEN 'COORDINATE_ZERO'
        WHEN c.variant IS NOT NULL THEN 'inside'
        WHEN g.id IS NULL THEN 'COORDINATE_OUT_OF_RANGE'
        WHEN declared IS NOT NULL THEN 'COUNTRY_MISMATCH'
        WHEN g.country_code IS NOT NULL THEN 'COUNTRY_DERIVED'
    END AS verdict, if(verdict = 'COUNTRY_DERIVED', g.country_code, declared) AS code,
        g.latitude, g.longitude
    FROM stated s
    LEFT JOIN reverse_geocode g ON g.id = s.id
    LEFT JOIN contained_points c ON c.id = s.id AND c.country_code = declared
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY c.variant) = 1
)
SELECT id, coalesce(y, latitude) AS latitude, coalesce(x, longitude) AS longitude,
    code AS country_code,
    (SELECT min(b.country_name) FROM boundaries b WHERE b.country_code = code) AS country_name,
    concat_ws(',',
        CASE verdict WHEN 'absent' THEN NULL WHEN 'inside' THEN repair ELSE verdict END,
        if(has_country AND declared IS NULL, 'COUNTRY_INVALID', NULL)
    ) AS issues
FROM judged
