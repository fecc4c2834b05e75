"""Species range sizes and the separate populations within each range."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from specimill.analytics.maps import mapped_species
from specimill.functions.geometry import grid_index
from specimill.functions.sql import with_columns, aliased_columns
from specimill.operators.components import connected_components
from specimill.runtime.tasks import map_rows
from specimill.runtime.workspace import materialize

Point = tuple[float, float]


def range_sizes(occurrences: DataFrame, cell_degrees: float = 1 / 64) -> DataFrame:
    """Compute location count, occupied cells, latitude range and convex hull area per species.

    Areas are in square degrees. Each batch is first reduced to a partial hull per species, so only
    those vertices are shuffled to build the final hull.
    """
    places = mapped_species(occurrences).groupBy(
        "species_key", *aliased_columns(x="longitude", y="latitude")
    )
    places = materialize(places.count(), "places")
    cell_expr = f"{grid_index('x', cell_degrees)}, {grid_index('y', cell_degrees)}"
    range_stats = places.groupBy("species_key").agg(
        *aliased_columns(
            records="sum(count)",
            places="count(*)",
            occupied_cells=f"count(DISTINCT {cell_expr})",
            min_latitude="min(y)",
            max_latitude="max(y)",
        )
    )
    sort_keys = ("species_key", "x", "y")
    sorted_places = places.select(*sort_keys).sortWithinPartitions(*sort_keys)
    vertices = sorted_places.mapInArrow(
        lambda batches: map(_find_hull_vertices, batches), sorted_places.schema
    )
    sorted_vertices = vertices.repartition("species_key").sortWithinPartitions(
        *sort_keys
    )
    areas = map_rows(
        sorted_vertices, _compute_hull_areas, "species_key bigint, hull_area double"
    )
    return range_stats.join(areas, "species_key")


def populations(occurrences: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Find each species' patches of 8-connected grid cells, wrapping at the antimeridian."""
    half_width = 180 * cells_per_degree

    def wrap_x(x: str) -> str:
        return f"int(pmod({x} + {half_width}, {2 * half_width}) - {half_width})"

    cell_cols = aliased_columns(
        y=f"int(floor(latitude * {cells_per_degree}))",
        x=wrap_x(f"floor(longitude * {cells_per_degree})"),
    )
    cells = mapped_species(occurrences).groupBy("species_key", *cell_cols)
    cells = cells.agg(*aliased_columns(records="count(*)", last_year="max(year)"))
    cells = materialize(
        with_columns(cells, node="monotonically_increasing_id()"), "cells"
    )

    east, west = wrap_x("x + 1"), wrap_x("x - 1")
    forward_neighbours = (
        f"stack(4, y, {east}, y + 1, {west}, y + 1, x, y + 1, {east}) AS (y, x)"
    )
    edges = cells.selectExpr("species_key", "node AS a", forward_neighbours).join(
        cells, ["species_key", "y", "x"]
    )
    labels = connected_components(
        edges.selectExpr("species_key AS graph", "a", "node AS b")
    )

    patches = cells.join(labels, "node", "left").groupBy(
        "species_key", *aliased_columns(patch="coalesce(component, node)")
    )
    patches = patches.agg(
        *aliased_columns(
            first="min(struct(y, x))",
            cells="count(*)",
            records="sum(records)",
            last_year="max(last_year)",
        )
    )
    # The window partition is bounded: a species has at most one patch per four grid cells.
    return patches.selectExpr(
        "species_key",
        "first.y AS cell_y",
        "first.x AS cell_x",
        "cells",
        "records",
        "last_year",
        "count(*) OVER (PARTITION BY species_key) AS populations",
    )


def _find_hull_vertices(places: pa.RecordBatch) -> pa.RecordBatch:
    """Return the lower and upper hull vertices of each species in a sorted batch of points.

    Each chain is found by repeatedly removing all points that do not form a convex turn.
    """
    species, x, y = (column.to_numpy() for column in places.columns)
    chains = []
    for orientation in (1, -1):
        chain, prev_size = np.arange(len(places)), None
        while len(chain) != prev_size:
            a, b, c, prev_size = chain[:-2], chain[1:-1], chain[2:], len(chain)
            turn = orientation * _cross_product(
                *((x[idx], y[idx]) for idx in (a, b, c))
            )
            chain = np.delete(
                chain, 1 + np.flatnonzero((species[a] == species[c]) & (turn <= 0))
            )
        chains.append(chain)
    return places.take(np.union1d(*chains))


def _compute_hull_areas(rows: Iterator[dict]) -> Iterator[dict]:
    for species_key, hull in _iter_species_hulls(rows):
        twice_area = sum(_cross_product(hull[0], a, b) for a, b in pairwise(hull))
        yield {"species_key": species_key, "hull_area": abs(twice_area) / 2}


def _iter_species_hulls(rows: Iterator[dict]) -> Iterator[tuple[int, list[Point]]]:
    for species_key, places in groupby(rows, itemgetter("species_key")):
        yield species_key, _convex_hull(map(itemgetter("x", "y"), places))


def _convex_hull(sorted_points: Iterable[Point]) -> list[Point]:
    """Run Andrew's monotone chain in one pass, keeping only the two hull chains in memory."""
    lower, upper = [], []
    for point in sorted_points:
        while len(lower) > 1 and _cross_product(lower[-2], lower[-1], point) <= 0:
            lower.pop()
        while len(upper) > 1 and _cross_product(upper[-2], upper[-1], point) >= 0:
            upper.pop()
        lower.append(point)
        upper.append(point)
    return lower + upper[-2:0:-1]


def _cross_product(a: Point, b: Point, c: Point) -> float:
    """Return twice the signed area of a triangle, positive for counter-clockwise vertices."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
