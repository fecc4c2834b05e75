"""Species distribution models on a one-degree grid.

Each cell belongs to several zones: spatial blocks of different sizes, a latitude band and an
elevation bin. A species is modelled by its occupancy rate in each zone's training cells, shrunk
towards its overall prevalence in sparsely sampled zones. A cell's score is the mean over its zones.
"""

from pyspark.sql import DataFrame

from specimill.analytics.maps import mapped_species
from specimill.functions.geometry import grid_index
from specimill.functions.sql import with_columns, aliased_columns
from specimill.runtime.sizing import repartition_evenly
from specimill.runtime.workspace import materialize, materialize_with_count

# Each block size is used twice, once offset by half a block, to reduce boundary effects.
_BLOCK_DEGREES = (6, 16, 40)
_LATITUDE_BAND_DEGREES = 10
_ELEVATION_BIN_M = 500
# Weight of a species' overall prevalence in each zone, as a pseudo-count of cells.
_PRIOR_CELLS = 15


def score_cells(
    occurrences: DataFrame, held_out: str, min_cells: int = 10, min_percent: int = 2
) -> DataFrame:
    """Return ``suitability`` (0 to 1) and a ``present`` flag per species and held-out cell.

    ``held_out`` is a SQL predicate on ``cell_lat`` and ``cell_lon``. A species is modelled if it
    occurs in at least ``min_cells`` training cells and at least ``min_percent`` percent of them.
    """
    cell_columns = aliased_columns(
        cell_lat=grid_index("latitude", 1), cell_lon=grid_index("longitude", 1)
    )
    # The size of each collected species set is bounded by the taxonomy.
    cell_aggs = aliased_columns(
        elevation="avg(elevation_m)", species="collect_set(species_key)"
    )
    cells = mapped_species(occurrences).groupBy(*cell_columns).agg(*cell_aggs)
    cells = with_columns(cells, held_out=held_out, zones=_zone_keys_sql())
    cells, training_count = materialize_with_count(cells, "NOT held_out")
    training = cells.filter("NOT held_out")
    to_predict = cells.filter("held_out")

    presence = training.selectExpr("explode(species) AS species_key", "zones")
    prevalence = (
        presence.groupBy("species_key")
        .count()
        .filter(
            f"count >= {min_cells} AND 100 * count >= {min_percent * training_count}"
        )
        .selectExpr("species_key", f"count / {max(training_count, 1)} AS overall")
    )
    zone_counts = training.selectExpr("explode(zones) AS zone").groupBy("zone").count()
    scores = _scores(
        to_predict, zone_counts, _count_occupied_cells(presence, prevalence)
    )
    observed = to_predict.selectExpr(
        "explode(species) AS species_key", "cell_lat", "cell_lon", "1 AS seen"
    )
    join_keys = ["species_key", "cell_lat", "cell_lon"]
    return scores.join(observed, join_keys, "left").selectExpr(
        *join_keys, "seen <=> 1 AS present", "suitability"
    )


def _zone_keys_sql() -> str:
    blocks = [
        f"""concat_ws(' ', 'block', {size}, {offset},
            floor((cell_lat + {offset}) / {size}), floor((cell_lon + {offset}) / {size}))"""
        for size in _BLOCK_DEGREES
        for offset in (0, size // 2)
    ]
    latitude_band = f"'belt ' || floor(cell_lat / {_LATITUDE_BAND_DEGREES})"
    elevation_bin = (
        f"concat_ws(' ', 'elevation', floor(elevation / {_ELEVATION_BIN_M}))"
    )
    return f"array({', '.join(blocks)}, {latitude_band}, {elevation_bin})"


def _count_occupied_cells(presence: DataFrame, prevalence: DataFrame) -> DataFrame:
    """Count occupied cells per species and zone.

    All latitude bands are included, even unoccupied ones, so that every cell gets a score.
    """
    occupied = presence.selectExpr(
        "species_key", "explode(zones) AS zone", "1 AS cells"
    )
    max_band = 90 // _LATITUDE_BAND_DEGREES
    bands = with_columns(prevalence, belt=f"explode(sequence(-{max_band}, {max_band}))")
    zero_filled = occupied.union(
        bands.selectExpr("species_key", "'belt ' || belt", "0")
    )
    by_zone = zero_filled.join(prevalence, "species_key").groupBy(
        "species_key", "overall", "zone"
    )
    return materialize(
        by_zone.agg(*aliased_columns(occupied="sum(cells)")), "occupancy"
    )


def _scores(
    cells: DataFrame, zone_counts: DataFrame, occupancy: DataFrame
) -> DataFrame:
    cell_zones = cells.selectExpr(
        "cell_lat", "cell_lon", "size(zones) AS zones", "explode(zones) AS zone"
    )
    weight = f"1 / (zones * (coalesce(count, 0) + {_PRIOR_CELLS}))"
    weighted = with_columns(
        with_columns(cell_zones.join(zone_counts, "zone", "left"), weight=weight),
        prior=f"{_PRIOR_CELLS} * sum(weight) OVER (PARTITION BY cell_lat, cell_lon)",
    )
    suitability = aliased_columns(
        suitability="least(sum(occupied * weight) + max(prior * overall), 1)"
    )
    joined = repartition_evenly(weighted).join(occupancy, "zone")
    return joined.groupBy("species_key", "cell_lat", "cell_lon").agg(*suitability)
