"""Country lookups: resolve country codes and names, and find the countries that contain a point.

Point-in-polygon tests use the planar even-odd rule. Only the edges at a point's latitude matter, so
every polygon is split into thin latitude strips and each strip is indexed by the grid cells it
spans. One equi-join then returns a handful of edges per point, however detailed the coastline.

The four cells that mirror each other across the equator and the prime meridian share a row, so the
same join also covers the point with the sign of either coordinate flipped.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from specimill.functions.geometry import is_valid_coordinate, crosses_east_ray
from specimill.functions.sql import with_columns, aliased_columns, struct_of
from specimill.runtime.sizing import fits_broadcast, join_lookup
from specimill.runtime.workspace import materialize

_BAND_DEGREES = 0.5
_BLOCK_DEGREES = 20
_BLOCKS_PER_BAND = 360 // _BLOCK_DEGREES + 2
_EDGE_BYTES = 48


def extract_boundary_edges(boundaries: DataFrame) -> DataFrame:
    """Return one row per edge of every ring, with its ``edge_no`` and ``edge(x1, y1, x2, y2)``.

    Points without finite coordinates are skipped, and a ring's last point links to its first.
    """
    rings = with_columns(boundaries, ring="explode(rings)")
    rings = with_columns(
        rings, ring="filter(ring, p -> abs(p.lon) + abs(p.lat) < double('inf'))"
    )
    next_point = "ring[(i + 1) % size(ring)]"
    edge = struct_of(
        x1="p.lon", y1="p.lat", x2=f"{next_point}.lon", y2=f"{next_point}.lat"
    )
    edges = f"posexplode(transform(ring, (p, i) -> {edge})) AS (edge_no, edge)"
    return rings.selectExpr("polygon_key", "country_code", "country_name", edges)


@dataclass(frozen=True)
class CountryLookup:
    """Lookup tables built from ``boundaries(polygon_key, country_code, country_name, rings)``."""

    cells: DataFrame
    labels: DataFrame
    broadcastable: bool

    @classmethod
    def of(cls, boundaries: DataFrame) -> "CountryLookup":
        edges = extract_boundary_edges(boundaries).filter("edge.y1 != edge.y2")
        band_edges = with_columns(
            edges,
            band=f"explode(sequence({_latitude_band('edge.y1')}, {_latitude_band('edge.y2')}))",
        )
        # In the worst case an edge is replicated to every longitude block of its band.
        broadcastable = fits_broadcast(band_edges, str(_EDGE_BYTES * _BLOCKS_PER_BAND))
        return cls(
            _build_grid_index(band_edges),
            _build_country_lookup(boundaries),
            broadcastable,
        )

    def stored(self) -> "CountryLookup":
        """Return a materialized copy of the lookup, for reuse across batches."""
        return replace(
            self, cells=materialize(self.cells), labels=materialize(self.labels)
        )

    def with_declared(
        self, df: DataFrame, output_col: str, code: str, name: str
    ) -> DataFrame:
        """Add the country code matching ``code``, or ``name`` if ``code`` is null, ignoring case."""
        join_key = f"coalesce('code:' || lower({code}), 'name:' || lower({name}))"
        return join_lookup(df, output_col, self.labels, join_key, self.broadcastable)

    def with_name(self, df: DataFrame, output_col: str, code: str) -> DataFrame:
        """Add the country name for ``code``, which must exactly match a code in the boundaries."""
        return join_lookup(
            df, output_col, self.labels, f"'name of:' || {code}", self.broadcastable
        )

    def with_cell(
        self, df: DataFrame, output_col: str, latitude: str, longitude: str
    ) -> DataFrame:
        """Add the grid cell ``find_containing_countries`` needs for a point and its reflections."""
        cell_id = _grid_cell_id(
            _steps_from_zero(latitude, _BAND_DEGREES),
            _steps_from_zero(longitude, _BLOCK_DEGREES),
        )
        join_key = f"if({is_valid_coordinate(latitude, longitude)}, {cell_id}, NULL)"
        return join_lookup(df, output_col, self.cells, join_key, self.broadcastable)


def find_containing_countries(cell: str, latitude: str, longitude: str) -> str:
    """Return SQL for the country codes of the polygons containing a point; null or empty if none."""
    strips = f"{cell}[{_quadrant(latitude, longitude)}]"
    crossed_edges = (
        f"filter(strip.edges, edge -> {crosses_east_ray('edge', latitude, longitude)})"
    )
    return f"filter({strips}, strip -> size({crossed_edges}) % 2 = 1).country_code"


def _steps_from_zero(degrees: str, width: float) -> str:
    return f"floor(abs({degrees}) / {width}D)"


def _step(degrees: str, max_degrees: int, width: float) -> str:
    """Return SQL for an increasing grid index; negating the coordinate gives its bitwise NOT."""
    abs_index = (
        f"least({_steps_from_zero(degrees, width)}, {int(max_degrees // width)})"
    )
    return f"({abs_index} ^ if({degrees} < 0, -1L, 0L))"


def _latitude_band(latitude: str) -> str:
    return _step(latitude, 90, _BAND_DEGREES)


def _block(longitude: str) -> str:
    return _step(longitude, 180, _BLOCK_DEGREES)


def _grid_cell_id(band: str, block: str) -> str:
    return f"{band} * {_BLOCKS_PER_BAND} + {block}"


def _quadrant(y: str, x: str) -> str:
    return f"if({y} < 0, 2, 0) + if({x} < 0, 1, 0)"


def _build_grid_index(band_edges: DataFrame) -> DataFrame:
    """Index the polygon strips by the grid cells and quadrants they overlap.

    An eastward ray crosses an even number of a strip's edges if it starts west of the strip, and
    none if it starts east of it, so a strip is indexed only within its own longitude range.
    """
    strips = band_edges.groupBy("band", "polygon_key", "country_code").agg(
        *aliased_columns(
            edges="collect_list(edge)",
            west="min(least(edge.x1, edge.x2))",
            east="max(greatest(edge.x1, edge.x2))",
        )
    )
    block_strips = with_columns(
        strips, block=f"explode(sequence({_block('west')}, {_block('east')}))"
    )
    strip = f"struct({_quadrant('band', 'block')} AS quadrant, country_code, edges)"
    by_quadrant = (
        "transform(sequence(0, 3), q -> filter(strips, strip -> strip.quadrant = q))"
    )
    return (
        block_strips.groupBy(
            *aliased_columns(
                cell=_grid_cell_id("greatest(band, ~band)", "greatest(block, ~block)")
            )
        )
        .agg(*aliased_columns(strips=f"collect_list({strip})"))
        .selectExpr("cell", f"{by_quadrant} AS quadrants")
    )


def _build_country_lookup(boundaries: DataFrame) -> DataFrame:
    """Map lower-cased codes and names to codes, and codes to names, taking the minimum per key."""
    entries = """stack(3,
        'code:' || lower(country_code), country_code,
        'name:' || lower(country_name), country_code,
        'name of:' || country_code, country_name
    ) AS (label, value)"""
    return (
        boundaries.selectExpr(entries)
        .groupBy("label")
        .agg(*aliased_columns(value="min(value)"))
    )
