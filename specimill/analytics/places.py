"""Spatial quality checks: country mismatches, geographic outliers and cross-dataset duplicates."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame

from specimill.facets.location import with_containing_countries
from specimill.functions import geometry
from specimill.functions.sql import with_columns, aliased_columns, struct_of
from specimill.lookups.countries import CountryLookup, extract_boundary_edges
from specimill.operators.proximity import cluster_sites
from specimill.runtime.workspace import materialize

_EDGES_PER_SEGMENT = 32
# Grid cell sizes, coarse to fine. The coarsest grid has one cell per map quadrant.
_CELL_DEGREES = (256, 32, 4, 0.5)


def country_mismatch_distances(
    occurrences: DataFrame, boundaries: DataFrame, countries: CountryLookup
) -> DataFrame:
    """Return each mismatched point's actual country and distance in degrees to the declared one."""
    point_keys = ["country_code", "latitude", "longitude"]
    mismatched = occurrences.filter(
        "array_contains(issues, 'COUNTRY_MISMATCH')"
    ).select("id", *point_keys)
    distances = _with_border_distance(
        mismatched.select(*point_keys).distinct(), boundaries
    )
    geocoded = with_containing_countries(distances, countries).selectExpr(
        *point_keys,
        "array_min(containing) AS found_in",
        "if(distance < 1e-9, 0, distance) AS distance_degrees",
    )
    return mismatched.join(materialize(geocoded), point_keys).select(
        "id", "country_code", "found_in", "distance_degrees"
    )


def _with_border_distance(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add each point's ``distance`` to its country's border, or null if there is no boundary.

    The border is split into segments, each with a bounding circle. Each occupied grid cell keeps
    only the segments that could be nearest to a location inside it, and passes these candidates to
    its child cells. A point is therefore compared with only the few candidates of its finest cell,
    regardless of the border's length.
    """
    segment_key = aliased_columns(stretch=f"edge_no DIV {_EDGES_PER_SEGMENT}")
    segments = extract_boundary_edges(boundaries).groupBy(
        "country_code", "polygon_key", *segment_key
    )
    segments = segments.agg(
        *aliased_columns(edges="collect_list(edge)", x="avg(edge.x1)", y="avg(edge.y1)")
    )
    endpoint_distance = "greatest(hypot(e.x1 - x, e.y1 - y), hypot(e.x2 - x, e.y2 - y))"
    radius = f"array_max(transform(edges, e -> {endpoint_distance})) + 1e-9"
    segments = with_columns(
        segments, radius=radius, stretch="struct(polygon_key, stretch)"
    )
    segments = materialize(segments, "stretches")
    points = materialize(points, "points")

    def build_cell_expr(degrees: float) -> str:
        east, north = (
            geometry.grid_index(axis, degrees) for axis in ("longitude", "latitude")
        )
        return struct_of(east=east, north=north)

    candidates = segments.select("country_code", "stretch", "x", "y", "radius")
    join_keys = ["country_code"]
    for parent_size, size in pairwise((_CELL_DEGREES[0], *_CELL_DEGREES)):
        cells = points.select(
            "country_code",
            *aliased_columns(
                outer=build_cell_expr(parent_size), cell=build_cell_expr(size)
            ),
        ).distinct()
        center_distance = (
            f"hypot((cell.east + 0.5D) * {size} - x, (cell.north + 0.5D) * {size} - y)"
        )
        upper_bound = (
            f"min({center_distance} + radius) OVER (PARTITION BY country_code, cell)"
        )
        candidates = with_columns(cells.join(candidates, join_keys), bound=upper_bound)
        # The cell diagonal bounds the distance between any two points in the cell.
        candidates = candidates.filter(
            f"{center_distance} - radius <= bound + {math.sqrt(2) * size}D"
        )
        candidates = candidates.selectExpr(
            "country_code", "stretch", "x", "y", "radius", "cell AS outer"
        )
        join_keys = ["country_code", "outer"]

    candidates = candidates.join(segments.select("stretch", "edges"), "stretch").select(
        *join_keys, "edges"
    )
    candidates = with_columns(points, outer=build_cell_expr(_CELL_DEGREES[-1])).join(
        materialize(candidates), join_keys, "left"
    )
    distance = geometry.distance_to_edge("edge", "latitude", "longitude")
    edges = with_columns(candidates, edge="explode_outer(edges)")
    return edges.groupBy(*points.columns).agg(
        *aliased_columns(distance=f"min({distance})")
    )


def geographic_outliers(
    occurrences: DataFrame, min_km: float = 2000, min_places: int = 10
) -> DataFrame:
    """Return records more than ``min_km`` from every other known location of their species.

    Locations are bucketed into cubes whose diagonal is that distance, so only a location that is
    alone in its cube can be an outlier. At 2,000 km the Earth's surface intersects about 600 cubes,
    which bounds the candidates per species regardless of record count. Bounding boxes then prune
    most cubes from the nearest-neighbour search.
    """
    location_keys = ["species_key", "latitude", "longitude"]
    records = occurrences.filter("mappable AND species_key IS NOT NULL").select(
        "id", *location_keys
    )
    chord_threshold = geometry.arc_to_chord_km(min_km)
    locations = with_columns(
        records.select(*location_keys).distinct(),
        point=geometry.to_cartesian("latitude", "longitude"),
    )
    locations = materialize(
        with_columns(
            locations,
            cube=geometry.grid_cube_index("point", chord_threshold / math.sqrt(3.001)),
        )
    )

    cubes = locations.groupBy("species_key", "cube").agg(
        *aliased_columns(
            size="count(*)",
            box=geometry.bounding_box("point"),
            latitude="min(latitude)",
            longitude="min(longitude)",
        )
    )
    cubes = with_columns(cubes, places="sum(size) OVER (PARTITION BY species_key)")
    cubes = cubes.filter(f"places >= {min_places}")
    candidates = cubes.filter("size = 1").selectExpr(
        "species_key", "struct(cube, box, latitude, longitude, places) AS suspect"
    )
    cube_pairs = candidates.join(
        cubes.select("species_key", "cube", "box"), "species_key"
    )
    upper_bound = f"min({geometry.max_chord_km('suspect.box', 'box')})"
    cube_pairs = with_columns(
        cube_pairs.filter("cube != suspect.cube"),
        bound=f"{upper_bound} OVER (PARTITION BY species_key, suspect.cube)",
    )
    remaining_pairs = cube_pairs.filter(
        f"bound > {chord_threshold}D AND {geometry.min_chord_km('suspect.box', 'box')} <= bound"
    )

    nearest_km = geometry.arc_km(
        f"min({geometry.chord_km('suspect.box.low', 'point')})"
    )
    outliers = (
        materialize(remaining_pairs.select("species_key", "cube", "suspect"))
        .join(locations.select("species_key", "cube", "point"), ["species_key", "cube"])
        .groupBy(
            "species_key", "suspect.latitude", "suspect.longitude", "suspect.places"
        )
        .agg(*aliased_columns(nearest_km=nearest_km))
        .filter(f"nearest_km > {min_km}D")
    )
    return records.join(outliers, location_keys).select(
        "id", *location_keys, "places", "nearest_km"
    )


def duplicate_clusters(occurrences: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Cluster records that are likely duplicates across datasets.

    Records match if they have the same species and day and lie within ``radius_km`` of each other.
    A cluster is a connected component of matches, identified by its lowest record id.
    """
    site_keys = ["topic", "source", "latitude", "longitude"]
    records = occurrences.filter(
        "mappable AND species_key IS NOT NULL AND record_day IS NOT NULL"
    )
    records = with_columns(
        records, topic="struct(species_key, record_day)", source="dataset_key"
    )
    species_days = records.groupBy("topic").agg(
        *aliased_columns(shared="min(source) != max(source)")
    )
    records = records.join(
        materialize(species_days.filter("shared")), "topic", "left_semi"
    )

    sites = records.groupBy(*site_keys).agg(
        *aliased_columns(records="count(*)", first_id="min(id)")
    )
    sites = cluster_sites(sites, radius_km)
    clusters = sites.groupBy("cluster").agg(
        *aliased_columns(
            cluster_id="min(first_id)",
            cluster_size="sum(records)",
            datasets="count(DISTINCT source)",
        )
    )
    duplicate_sites = sites.join(
        materialize(clusters.filter("datasets > 1")), "cluster"
    )
    return records.join(duplicate_sites, site_keys).select(
        "id", "cluster_id", "cluster_size", "datasets"
    )
