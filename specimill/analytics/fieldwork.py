"""Fieldwork analytics: collector trips and species co-occurrence."""

from pyspark.sql import DataFrame

from specimill.analytics.maps import mapped_species
from specimill.facets.collectors import parse_collector_names
from specimill.functions import geometry
from specimill.functions.sql import with_columns, aliased_columns
from specimill.runtime.sizing import repartition_evenly
from specimill.runtime.workspace import materialize, materialize_with_count

_BLOCK_SPECIES = 256
_VISIT_PAIRS_PER_TASK = 1_000_000


def collector_trips(occurrences: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Sessionize each collector's field days into trips, with the maximum distance per day.

    An implausible distance indicates a wrong date or location. ``occurrences`` must include
    ``recorded_by``. Records are first aggregated to one row per collector and day, so each window
    partition is bounded by the number of days.
    """
    collectors = f"array_distinct(transform({parse_collector_names('recorded_by')}, name -> lower(name)))"
    records = with_columns(
        occurrences.filter("mappable AND record_day IS NOT NULL"),
        collector=f"explode({collectors})",
    )
    days = records.groupBy("collector", "record_day").agg(
        *aliased_columns(
            records="count(*)",
            countries="collect_set(country_code)",
            first="min(struct(id, latitude, longitude))",
        )
    )
    window = "OVER (PARTITION BY collector ORDER BY record_day)"
    days = with_columns(
        days, place=geometry.to_cartesian("first.latitude", "first.longitude")
    )
    days = with_columns(
        days,
        gap=f"datediff(record_day, lag(record_day) {window})",
        came_from=f"lag(place) {window}",
    )
    distance_km = geometry.arc_km(geometry.chord_km("place", "came_from"))
    days = with_columns(
        days,
        first_day=f"max(if(gap <= {max_gap_days}, NULL, record_day)) {window}",
        km_per_day=f"if(gap <= {max_gap_days}, {distance_km} / gap, NULL)",
    )
    return days.groupBy("collector", "first_day").agg(
        *aliased_columns(
            last_day="max(record_day)",
            days="int(count(*))",
            records="sum(records)",
            countries="size(array_distinct(flatten(collect_set(countries))))",
            max_km_per_day="max(km_per_day)",
        )
    )


def species_cooccurrence(occurrences: DataFrame) -> DataFrame:
    """Return species pairs that share at least two visits, with their Jaccard index and lift.

    A visit is the set of records with the same dataset, day and coordinates. Each species is
    excluded from its own largest visit during pair generation. This undercounts a pair by at most
    one visit, which a later join adds back, so no qualifying pair is lost. It also limits skew: a
    huge visit that is the largest for all its species generates no pairs.
    """
    records = mapped_species(occurrences).filter("record_day IS NOT NULL")
    visits = records.groupBy("dataset_key", "record_day", "latitude", "longitude")
    # The collected set is bounded by the number of species in the taxonomy.
    visits = visits.agg(*aliased_columns(species="collect_set(species_key)"))
    visits, total_visits = materialize_with_count(
        visits.selectExpr(
            "struct(size(species) AS size, monotonically_increasing_id() AS no) AS visit",
            "species",
        )
    )
    presence = visits.selectExpr("visit", "explode(species) AS species_key")
    species = presence.groupBy("species_key").agg(
        *aliased_columns(visits="count(*)", largest="max(visit)")
    )
    species = materialize(species.filter("visits > 1"))

    smaller_visits = (
        presence.filter("visit.size > 1")
        .join(species, "species_key")
        .filter("visit < largest")
    )
    pairs = (
        _count_species_pairs(smaller_visits, total_visits // _VISIT_PAIRS_PER_TASK)
        .join(species.toDF("species_a", "visits_a", "largest_a"), "species_a")
        .join(species.toDF("species_b", "visits_b", "largest_b"), "species_b")
    )
    with_excluded_visit = with_columns(
        pairs,
        visit="least(largest_a, largest_b)",
        species_key="if(largest_a < largest_b, species_b, species_a)",
    )
    joined = with_excluded_visit.join(
        with_columns(presence, met="1"), ["visit", "species_key"], "left"
    )
    cooccurrences = with_columns(
        joined, shared_visits="count + coalesce(met, 0)"
    ).filter("shared_visits > 1")
    return cooccurrences.selectExpr(
        "species_a",
        "species_b",
        "shared_visits",
        "visits_a",
        "visits_b",
        "shared_visits / (visits_a + visits_b - shared_visits) AS jaccard",
        f"shared_visits * {total_visits}D / (double(visits_a) * visits_b) AS lift",
    )


def _count_species_pairs(presence: DataFrame, tasks: int) -> DataFrame:
    """Count the visits shared by each pair of species.

    Species lists are split into blocks to spread long lists across tasks. Identical block pairs
    are exploded only once.
    """
    species_lists = presence.groupBy("visit").agg(
        *aliased_columns(species="sort_array(collect_list(species_key))")
    )
    offsets = species_lists.filter("size(species) > 1")
    offsets = with_columns(
        offsets, i=f"explode(sequence(1, size(species), {_BLOCK_SPECIES}))"
    )
    offsets = with_columns(
        offsets, j=f"explode(sequence(i, size(species), {_BLOCK_SPECIES}))"
    )
    block_cols = aliased_columns(
        lows=f"slice(species, i, {_BLOCK_SPECIES})",
        highs=f"slice(species, j, {_BLOCK_SPECIES})",
    )
    blocks = repartition_evenly(offsets.groupBy(*block_cols).count(), tasks)
    pairs = with_columns(
        with_columns(blocks, species_a="explode(lows)"), species_b="explode(highs)"
    )
    grouped_pairs = pairs.filter("species_a < species_b").groupBy(
        "species_a", "species_b"
    )
    return grouped_pairs.agg(*aliased_columns(count="sum(count)"))
