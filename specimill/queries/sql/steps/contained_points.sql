-- uses: point_variants, boundary_edges
SELECT DISTINCT point_variants.*, country_code
FROM point_variants
JOIN (
    SELECT x, y, polygon_key, country_code
    FROM (SELECT DISTINCT x, y FROM point_variants WHERE abs(y) <= 90 AND abs(x) <= 180)
    JOIN boundary_edges ON least(y1, y2) <= y AND y < greatest(y1, y2)
    GROUP BY ALL
    HAVING count(*) FILTER (x1 + (x2 - x1) * (y - y1) / (y2 - y1) > x) % 2 = 1
) USING (x, y)
