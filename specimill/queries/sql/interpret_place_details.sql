-- uses: record_numbers
WITH judged AS (
    SELECT n.*, locality,
        r.coordinate_uncertainty_in_meters IS NOT NULL
            AND coalesce(n.coordinate_uncertainty_in_meters, 0) <= 0 AS bad_uncertainty,
        (r.minimum_elevation_in_meters IS NULL) <> (n.minimum_elevation_in_meters IS NULL)
            OR (r.maximum_elevation_in_meters IS NULL) <> (n.maximum_elevation_in_meters IS NULL)
            OR n.minimum_elevation_in_meters > n.maximum_elevation_in_meters AS bad_elevation,
        (r.minimum_depth_in_meters IS NULL) <> (n.minimum_depth_in_meters IS NULL)
            OR (r.maximum_depth_in_meters IS NULL) <> (n.maximum_depth_in_meters IS NULL)
            OR n.minimum_depth_in_meters > n.maximum_depth_in_meters AS bad_depth
    FROM tidy_records r JOIN record_numbers n USING (id)
)
SELECT id, locality, if(bad_uncertainty, NULL, coordinate_uncertainty_in_meters) AS uncertainty_m,
    if(bad_elevation, NULL, list_avg([minimum_elevation_in_meters, maximum_elevation_in_meters]))
        AS elevation_m,
    if(bad_depth, NULL, list_avg([minimum_depth_in_meters, maximum_depth_in_meters])) AS depth_m,
    concat_ws(',',
        if(bad_depth, 'DEPTH_INVALID', NULL), if(bad_elevation, 'ELEVATION_INVALID', NULL),
        if(bad_uncertainty, 'UNCERTAINTY_INVALID', NULL)
    ) AS issues
FROM judged
