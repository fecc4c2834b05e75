"""Grid aggregations of occurrences: density tiles, diversity metrics and spatial thinning."""

from pyspark.sql import DataFrame

from specimill.functions.geometry import grid_index
from specimill.functions.sql import with_columns, aliased_columns


def mapped_species(occurrences: DataFrame) -> DataFrame:
    """Return the mappable records that are identified to species level."""
    return occurrences.filter("mappable AND species_key IS NOT NULL")


def density_tiles(occurrences: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Compute record count, species count and year range per map cell at every zoom level.

    Cells are 180 / 2^zoom degrees wide. Records are aggregated once at ``max_zoom``, and those
    aggregates are rolled up to the lower zoom levels.
    """
    cell_degrees = 180 / 2**max_zoom
    grid_rows = 2**max_zoom
    cell_cols = aliased_columns(
        x=f"least({grid_index('(longitude + 180)', cell_degrees)}, {2 * grid_rows - 1})",
        y=f"least({grid_index('(90 - latitude)', cell_degrees)}, {grid_rows - 1})",
    )
    base_tiles = occurrences.filter("mappable").groupBy(*cell_cols, "species_key")
    base_tiles = base_tiles.agg(
        *aliased_columns(
            records="count(*)", first_year="min(year)", last_year="max(year)"
        )
    )
    parent_cols = aliased_columns(
        **{axis: f"shiftright({axis}, {max_zoom} - zoom)" for axis in ("x", "y")}
    )
    by_tile = with_columns(
        base_tiles, zoom=f"explode(sequence(0, {max_zoom}))"
    ).groupBy("zoom", *parent_cols)
    return by_tile.agg(
        *aliased_columns(
            records="sum(records)",
            species="count(DISTINCT species_key)",
            first_year="min(first_year)",
            last_year="max(last_year)",
        )
    )


def write_tiles(tiles: DataFrame, path: str) -> DataFrame:
    """Write tiles partitioned by zoom to allow partition pruning, and return the written table."""
    tiles.write.partitionBy("zoom").parquet(path)
    return (
        tiles.sparkSession.read.schema(tiles.schema)
        .parquet(path)
        .select(*tiles.columns)
    )


def grid_diversity(occurrences: DataFrame, cell_degrees: float = 1) -> DataFrame:
    """Compute richness, Shannon diversity, bias-corrected Chao1 and weighted endemism per cell."""
    cell_cols = aliased_columns(
        cell_lat=grid_index("latitude", cell_degrees),
        cell_lon=grid_index("longitude", cell_degrees),
    )
    counts = (
        mapped_species(occurrences)
        .groupBy(*cell_cols, "species_key")
        .agg(*aliased_columns(n="count(*)"))
    )
    # The window partition is bounded: a species has at most one row per grid cell.
    counts = with_columns(
        counts, cells_occupied="count(*) OVER (PARTITION BY species_key)"
    )
    singletons = "count_if(n = 1)"
    doubletons = "count_if(n = 2)"
    return counts.groupBy("cell_lat", "cell_lon").agg(
        *aliased_columns(
            records="sum(n)",
            species="count(*)",
            shannon="if(count(*) = 1, 0, ln(sum(n)) - sum(n * ln(n)) / sum(n))",
            chao1=f"count(*) + {singletons} * ({singletons} - 1) / (2 * ({doubletons} + 1))",
            endemism="sum(1 / cells_occupied)",
        )
    )


def thin_records(occurrences: DataFrame, cell_degrees: float = 0.25) -> DataFrame:
    """Keep one record per species and cell, by lowest uncertainty, latest year, then lowest id."""
    cell_cols = aliased_columns(
        cell_y=grid_index("latitude", cell_degrees),
        cell_x=grid_index("longitude", cell_degrees),
    )
    best_record_expr = """min(struct(
        uncertainty_m IS NULL, uncertainty_m, year IS NULL, -year, id, latitude, longitude
    ))"""
    grouped = mapped_species(occurrences).groupBy("species_key", *cell_cols)
    return grouped.agg(
        *aliased_columns(best=best_record_expr, records="count(*)")
    ).select(
        "species_key",
        "cell_y",
        "cell_x",
        "best.id",
        "best.latitude",
        "best.longitude",
        "records",
    )
