"""Bioregions: grid cells clustered by species composition, regardless of location."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame

from specimill.analytics.maps import mapped_species
from specimill.functions.geometry import grid_index
from specimill.functions.sql import with_columns, aliased_columns, struct_of
from specimill.operators.ordered import OrderedGroups, with_global_row_number
from specimill.runtime.workspace import (
    materialize,
    materialize_with_count,
    new_work_path,
)

# Early-stopping threshold per k-means run: the largest region's size as a multiple of the mean.
_TOLERATED_SHARES = (2, 2, 3, 3, 4, 4, 4, 4, 4, 4)


def find_bioregions(
    occurrences: DataFrame, regions: int, cell_degrees: float = 5, min_species: int = 10
) -> DataFrame:
    """Assign a ``region`` to each cell with enough ``species``, using k-means with cosine distance.

    Cells with the same species form one *community* and always share a region. Subject to that, no
    region is empty or holds more than half the cells: the most balanced of several runs is kept,
    and then its largest region is split repeatedly until both conditions hold.
    """
    cell_columns = aliased_columns(
        cell_y=grid_index("latitude", cell_degrees),
        cell_x=grid_index("longitude", cell_degrees),
    )
    # The set of species collected per cell is bounded by the size of the taxonomy.
    species_keys = aliased_columns(keys="sort_array(collect_set(species_key))")
    cells = mapped_species(occurrences).groupBy(*cell_columns).agg(*species_keys)
    cells = with_columns(
        cells, species="bigint(size(keys))", community="xxhash64(keys)"
    )
    cells, n_cells = materialize_with_count(cells.filter(f"species >= {min_species}"))
    if n_cells:
        communities = cells.groupBy("community").agg(
            *aliased_columns(keys="first(keys)", cells="count(*)")
        )
        clustered = _cluster_communities(
            build_species_vectors(materialize(communities)), regions
        )
        cells = cells.join(
            _fill_empty_clusters(clustered, regions).select("community", "region"),
            "community",
        )
    return cells.selectExpr(
        "cell_y", "cell_x", "species", "region" if n_cells else "0 AS region"
    )


def build_species_vectors(communities: DataFrame) -> DataFrame:
    """Return ``(community, cells, ranks, features)``, with one dimension per species in ``keys``.

    Species are ranked from 0, the most widespread first.
    """
    community_species = communities.selectExpr(
        "community", "cells", "explode(keys) AS species_key"
    )
    species = community_species.groupBy("species_key").agg(
        *aliased_columns(rarity="-sum(cells)")
    )
    species, n_species = materialize_with_count(
        with_global_row_number(species, ["rarity", "species_key"], "number")
    )
    ranked = community_species.join(species, "species_key").groupBy(
        "community", "cells"
    )
    ranked = ranked.agg(
        *aliased_columns(ranks="sort_array(collect_list(int(number - 1)))")
    )

    # This struct matches VectorUDT's storage layout, so it can be read back as a sparse vector.
    sparse_vector = struct_of(
        type="0Y", size=n_species, indices="ranks", values="transform(ranks, r -> 1D)"
    )
    spark = communities.sparkSession
    path = new_work_path(communities.sparkSession, "vectors")
    with_columns(ranked, features=sparse_vector).sort("community").write.parquet(path)
    return spark.read.schema(ranked.schema[:].add("features", VectorUDT())).parquet(
        path
    )


def _cluster_communities(vectors: DataFrame, regions: int) -> DataFrame:
    runs = []
    for seed, max_skew in enumerate(_TOLERATED_SHARES):
        k_means = KMeans(
            k=regions, seed=seed, distanceMeasure="cosine", predictionCol="region"
        )
        assignments = k_means.fit(vectors).transform(vectors).drop("features")
        sizes = [cells for cells, _ in _sizes(assignments).values()]
        runs.append((regions - len(sizes), max(sizes), seed, assignments))
        n_empty, max_size, _, best_assignments = min(runs)
        is_balanced = not n_empty and max_size * regions <= max_skew * sum(sizes)
        if is_balanced or len(sizes) == vectors.count():
            break
    return materialize(best_assignments, "regions")


def _sizes(assignments: DataFrame) -> dict[int, tuple[int, int]]:
    """Return the cell count and community count of each non-empty region."""
    sizes = assignments.groupBy("region").agg(
        *aliased_columns(cells="sum(cells)", communities="count(*)")
    )
    return {row.region: (row.cells, row.communities) for row in sorted(sizes.collect())}


def _fill_empty_clusters(assignments: DataFrame, regions: int) -> DataFrame:
    while True:
        sizes = _sizes(assignments)
        empty_regions = sorted(set(range(regions)) - set(sizes))
        largest = max(
            (r for r in sizes if sizes[r][1] > 1), key=sizes.get, default=None
        )
        if largest is None:
            return assignments
        if not empty_regions:
            if regions < 3 or 2 * sizes[largest][0] <= sum(
                cells for cells, _ in sizes.values()
            ):
                return assignments
            merge_source, merge_target, *_ = sorted(sizes, key=sizes.get)
            assignments = with_columns(
                assignments,
                region=f"if(region = {merge_source}, {merge_target}, region)",
            )
            empty_regions = [merge_source]
        # Ordering by ranks keeps communities with the same widespread species adjacent.
        cumulative = OrderedGroups.measured_on(assignments, ["region"]).running_sums(
            assignments, ["ranks"], so_far="cells"
        )
        should_reassign = f"region = {largest} AND 2 * so_far - cells > so_far_total"
        reassigned = with_columns(
            cumulative, region=f"if({should_reassign}, {empty_regions[0]}, region)"
        )
        assignments = materialize(reassigned.select(*assignments.columns), "regions")
