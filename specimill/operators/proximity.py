"""Cluster sites by distance without an all-pairs comparison in dense areas.

Sites are assigned to grid cubes, and pairs of neighbouring cubes are classified by their bounding
boxes. Pairs that are out of range, or already in one cluster, are pruned. Pairs entirely within
range are linked through two representative sites per cube. Sites are compared pairwise only if one
of the cubes has few sites; otherwise both are subdivided and reclassified. The result is exact.
"""

from itertools import product

from pyspark.sql import DataFrame

from specimill.functions import geometry
from specimill.functions.sql import with_columns, aliased_columns, struct_of
from specimill.operators.components import connected_components
from specimill.runtime.workspace import materialize, materialize_with_metrics

MAX_PAIRWISE_SITES = 24

# The cube itself and the 13 neighbours that sort after it, so each pair is generated once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)
]

# A block is eight cubes wide, which bounds the join fan-out per cube.
_BLOCK_BITS = 3


def cluster_sites(sites: DataFrame, max_distance_km: float) -> DataFrame:
    """Add ``cluster`` to ``sites(topic, source, latitude, longitude, ...)``.

    Two sites are linked if they have the same topic and different sources and are at most
    ``max_distance_km`` apart. Clusters are the connected components of these links.
    """
    max_chord = geometry.arc_to_chord_km(max_distance_km)
    cube_size = max_chord * (1 + 1e-9)
    sites = with_columns(sites, point=geometry.to_cartesian("latitude", "longitude"))
    sites = materialize(
        with_columns(sites, cluster="monotonically_increasing_id()"), "sites"
    )
    dense_pairs = None
    while True:
        gridded_sites = with_columns(
            sites, cube=geometry.grid_cube_index("point", cube_size)
        )
        cubes = _summarize_cubes(gridded_sites)
        pairs = (
            _pair_neighbouring_cubes(cubes)
            if dense_pairs is None
            else _subdivide_cube_pairs(dense_pairs, cubes)
        )
        pairs, pair_counts = materialize_with_metrics(
            _classify_cube_pairs(pairs, max_chord),
            **{
                verdict: f"count_if(verdict = '{verdict}')"
                for verdict in ("few", "whole", "crowded")
            },
        )
        if pair_counts["few"] or pair_counts["whole"]:
            links = _link_sites_pairwise(pairs, gridded_sites, max_chord)
            if pair_counts["whole"]:
                links = links.union(_link_to_representatives(pairs, gridded_sites))
            sites = _merged(sites, links)
        if not pair_counts["crowded"]:
            return sites.drop("point")
        dense_pairs = pairs.filter("verdict = 'crowded'")
        cube_size = cube_size / 2


def _summarize_cubes(gridded_sites: DataFrame) -> DataFrame:
    """Aggregate sites per cube, with one representative each from its min and max source."""
    summary = struct_of(
        sites="count(*)",
        box=geometry.bounding_box("point"),
        low="min(struct(source, cluster))",
        high="max(struct(source, cluster))",
        only_source="if(min(source) = max(source), min(source), NULL)",
        only_cluster="if(min(cluster) = max(cluster), min(cluster), NULL)",
    )
    return gridded_sites.groupBy("topic", "cube").agg(*aliased_columns(summary=summary))


def _pair_neighbouring_cubes(cubes: DataFrame) -> DataFrame:
    """Pair each cube with the cubes at its ``_NEIGHBOUR_OFFSETS``.

    Joining on blocks shuffles a cube once per block it touches rather than once per neighbour.
    """

    def block_at(offset: tuple[int, ...]) -> str:
        axis_offsets = zip(geometry.AXES, offset)
        return struct_of(
            **{a: f"shiftright(cube.{a} + {n}, {_BLOCK_BITS})" for a, n in axis_offsets}
        )

    neighbour_blocks = f"explode(array_distinct(array({', '.join(map(block_at, _NEIGHBOUR_OFFSETS))})))"
    left = with_columns(cubes, block=neighbour_blocks).toDF(
        "topic", "cube_a", "a", "block"
    )
    right = with_columns(cubes, block=block_at((0, 0, 0))).toDF(
        "topic", "cube_b", "b", "block"
    )
    is_adjacent = " AND ".join(
        f"abs(cube_a.{axis} - cube_b.{axis}) <= 1" for axis in geometry.AXES
    )
    pairs = left.join(right, ["topic", "block"]).filter(
        f"{is_adjacent} AND cube_a <= cube_b"
    )
    return pairs.drop("block")


def _subdivide_cube_pairs(dense_pairs: DataFrame, cubes: DataFrame) -> DataFrame:
    parent = struct_of(
        **{axis: f"shiftright(cube.{axis}, 1)" for axis in geometry.AXES}
    )
    child_cubes = with_columns(cubes, parent=parent)
    return (
        dense_pairs.selectExpr("topic", "cube_a AS parent_a", "cube_b AS parent_b")
        .join(
            child_cubes.toDF("topic", "cube_a", "a", "parent_a"), ["topic", "parent_a"]
        )
        .join(
            child_cubes.toDF("topic", "cube_b", "b", "parent_b"), ["topic", "parent_b"]
        )
        .filter("parent_a != parent_b OR cube_a <= cube_b")
    )


def _classify_cube_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    same_source_or_cluster = (
        "(a.only_source = b.only_source OR a.only_cluster = b.only_cluster)"
    )
    within_range = f"{geometry.min_chord_km('a.box', 'b.box')} <= {max_chord}D"
    verdict = f"""CASE
        WHEN least(a.sites, b.sites) <= {MAX_PAIRWISE_SITES} THEN 'few'
        WHEN {geometry.max_chord_km("a.box", "b.box")} <= {max_chord}D THEN 'whole'
        ELSE 'crowded'
    END"""
    candidates = pairs.filter(
        f"{within_range} AND {same_source_or_cluster} IS NOT TRUE"
    )
    return with_columns(candidates, verdict=verdict)


def _link_sites_pairwise(
    pairs: DataFrame, gridded_sites: DataFrame, max_chord: float
) -> DataFrame:
    members = gridded_sites.selectExpr(
        "topic", "cube", "struct(source, point, cluster) AS site"
    )
    return (
        pairs.filter("verdict = 'few'")
        .join(members.toDF("topic", "cube_a", "one"), ["topic", "cube_a"])
        .join(members.toDF("topic", "cube_b", "other"), ["topic", "cube_b"])
        .filter("one.source != other.source")
        .filter(f"{geometry.chord_km('one.point', 'other.point')} <= {max_chord}D")
        .selectExpr("topic", "one.cluster AS a", "other.cluster AS b")
    )


def _link_to_representatives(pairs: DataFrame, gridded_sites: DataFrame) -> DataFrame:
    """Link each site to the other cube's representatives.

    This gives the same connected components as linking the sites pairwise.
    """
    representatives = (
        "stack(4, cube_a, b.low, cube_a, b.high, cube_b, a.low, cube_b, a.high)"
    )
    members = gridded_sites.select("topic", "cube", "source", "cluster").distinct()
    return (
        pairs.filter("verdict = 'whole'")
        .selectExpr("topic", f"{representatives} AS (cube, witness)")
        .distinct()
        .join(members, ["topic", "cube"])
        .filter("source != witness.source")
        .selectExpr("topic", "cluster AS a", "witness.cluster AS b")
    )


def _merged(sites: DataFrame, links: DataFrame) -> DataFrame:
    edges = (
        links.filter("a != b")
        .selectExpr("xxhash64(topic) AS graph", "a", "b")
        .distinct()
    )
    joined = sites.join(
        connected_components(edges).toDF("cluster", "component"), "cluster", "left"
    )
    return materialize(
        with_columns(joined, cluster="coalesce(component, cluster)").drop("component"),
        "sites",
    )
