SELECT polygon_key, country_code, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
FROM (
    SELECT polygon_key, country_code, unnest(points) AS a, unnest(points[2:] || points[:1]) AS b
    FROM (
        SELECT polygon_key, country_code,
            [p FOR p IN ring IF p.lon IS NOT NULL AND p.lat IS NOT NULL] AS points
        FROM (SELECT polygon_key, country_code, unnest(rings) AS ring FROM boundaries)
    )
)
