"""Deduplicate records by id and detect duplicates with conflicting content."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, MapType, StringType, StructType

from specimill.functions.sql import with_columns, aliased_columns
from specimill.functions.text import is_filled, null_if_empty, empty_if_null
from specimill.runtime.settings import BROADCAST_BYTES
from specimill.runtime.sizing import likely_hot_groups
from specimill.runtime.workspace import materialize, materialize_with_metrics
from specimill.terms import CONTENT_COLUMNS

# SQL predicates selecting the ids that each policy keeps.
DEDUP_POLICIES = {
    "drop_conflicting": "NOT conflicting",
    "drop_all": "copies = 1",
    "keep_one": "true",
}

# Equivalents of the aggregations below for an id with a single row.
_SINGLE_ROW_AGGREGATES = {
    "copies": "1L",
    "variants": "1L",
    "conflicting": "false",
    "first_harvested_at": "harvested_at",
    "last_harvested_at": "harvested_at",
}

_BROADCAST_HASH_BYTES = 64


def fingerprint(rows: DataFrame, content: Sequence[str] = CONTENT_COLUMNS) -> str:
    """Return SQL for a 64-bit hash of a row's raw content, treating null strings as empty.

    Fingerprints are compared only between rows with the same id, so the collision probability
    stays at 2^-64 regardless of table size.
    """

    def build_hash_input(expr: str, data_type: DataType) -> str:
        if isinstance(data_type, StringType):
            return empty_if_null(expr)
        if isinstance(data_type, StructType):
            return ", ".join(
                build_hash_input(f"{expr}.{field.name}", field.dataType)
                for field in data_type
            )
        if isinstance(data_type, MapType):
            return f"sort_array(map_entries({expr}))"
        return f"{expr} IS NULL, {expr}"

    return f"xxhash64({', '.join(build_hash_input(c, rows.schema[c].dataType) for c in content)})"


def nullify_empty_cells(
    rows: DataFrame, content: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Replace empty strings with null in the ``content`` columns."""
    return rows.selectExpr(
        *(
            (
                f"{null_if_empty(column)} AS {column}"
                if column in content and data_type == "string"
                else f"`{column}`"
            )
            for column, data_type in rows.dtypes
        )
    )


def id_states(
    rows: DataFrame, content: Sequence[str] = CONTENT_COLUMNS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-blank id with ``copies``, ``conflicting`` and its content.

    The content is meaningful only for non-conflicting ids. This is a single aggregation that works
    in both batch and streaming queries. Duplicates are combined map-side, so a placeholder id on a
    third of all rows costs no more than any other, and unused content columns are pruned before
    the shuffle.
    """
    id_aggs = aliased_columns(
        **_shared_content_aggregates(rows, content),
        copies="count(*)",
        conflicting="min(_fingerprint) != max(_fingerprint)",
        **_harvest_time_aggregates(rows, "harvested_at", "harvested_at"),
    )
    return _filter_rows_with_id(rows, content).groupBy(*scope, "id").agg(*id_aggs)


def stored_id_states(
    table: DataFrame,
    content: Sequence[str] = CONTENT_COLUMNS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute ``id_states`` for a columnar table, where scanning only the ids is cheap."""
    return _aggregate_duplicate_ids(table, content, scope, id_states)


def dealt_id_states(
    rows: DataFrame, content: Sequence[str], scope: Sequence[str], tasks: int
) -> DataFrame:
    """Compute ``id_states`` for large, wide inputs, shuffling into ``tasks`` partitions first.

    Map-side aggregation makes each task sort its entire input, which spills and barely reduces the
    shuffle when most ids are unique. Only hot ids are therefore pre-aggregated.
    """
    keys = [*scope, "id"]
    rows = rows.filter(is_filled("id"))
    hot_keys = materialize(likely_hot_groups(rows, keys), "hot-ids")
    if hot_keys.isEmpty():
        return id_states(rows.repartition(tasks, *keys), content, scope)

    hot_keys = hot_keys.hint("broadcast")
    hot_states = id_states(rows.join(hot_keys, keys, "left_semi"), content, scope)
    non_hot_rows = rows.join(hot_keys, keys, "left_anti")
    states = hot_states.union(
        non_hot_rows.selectExpr(
            *(_SINGLE_ROW_AGGREGATES.get(c, c) for c in hot_states.columns)
        )
    )
    id_aggs = aliased_columns(
        **_shared_content_aggregates(states, content),
        copies="sum(copies)",
        conflicting="bool_or(conflicting) OR min(_fingerprint) != max(_fingerprint)",
        **_harvest_time_aggregates(states, "first_harvested_at", "last_harvested_at"),
    )
    return (
        _filter_rows_with_id(states.repartition(tasks, *keys), content)
        .groupBy(*keys)
        .agg(*id_aggs)
    )


def unique_ids(
    rows: DataFrame,
    policy: str = "drop_conflicting",
    content: Sequence[str] = CONTENT_COLUMNS,
    scope: Sequence[str] = (),
    stored: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate by id and count each id's ``copies``. Rows with a blank id are dropped.

    Ids are compared as exact strings within the ``scope`` columns. Set ``stored`` for rows read
    from a columnar table, so that unique ids can skip the shuffle. Set ``tasks`` to repartition
    inputs that are too large to sort map-side. The policies are:

    * ``drop_conflicting`` keeps one copy of exact duplicates and drops ids with conflicting rows.
    * ``drop_all`` keeps only ids that occur once.
    * ``keep_one`` keeps every id and counts its ``variants``. The most frequent variant is kept,
      and the fingerprint breaks ties, so row order does not matter. It ignores ``tasks``.
    """
    if policy not in DEDUP_POLICIES:
        raise ValueError(
            f"policy must be one of {list(DEDUP_POLICIES)}, not '{policy}'"
        )
    compute_states = partial(dealt_id_states, tasks=tasks) if tasks else id_states
    aggregate = _select_most_common_variants if policy == "keep_one" else compute_states
    if stored:
        records = _aggregate_duplicate_ids(rows, content, scope, aggregate)
    else:
        records = aggregate(rows, content, scope)
    return records.filter(DEDUP_POLICIES[policy]).drop("conflicting")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, using an aggregation to tolerate hot keys."""
    value_columns = ", ".join(
        f"`{column}`" for column in rows.columns if column not in keys
    )
    latest = aliased_columns(
        _latest=f"max_by(struct({value_columns}), struct({', '.join(order_by)}))"
    )
    return rows.groupBy(*keys).agg(*latest).selectExpr(*keys, "_latest.*")


def _aggregate_duplicate_ids(
    table: DataFrame,
    content: Sequence[str],
    scope: Sequence[str],
    aggregate: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame],
) -> DataFrame:
    """Return the result of ``aggregate``, running it only on ids that occur more than once.

    Most ids are unique, and their rows skip the shuffle. This requires broadcasting the hashes of
    duplicate ids; if they exceed the broadcast threshold, all rows are aggregated instead.
    """
    rows = with_columns(
        table.filter(is_filled("id")), _id_hash=f"xxhash64({', '.join([*scope, 'id'])})"
    )
    id_counts = with_columns(rows, _task="spark_partition_id()").groupBy("_id_hash")
    id_counts = id_counts.agg(*aliased_columns(copies="count(*)", task="min(_task)"))
    duplicate_hashes, metrics = materialize_with_metrics(
        id_counts.filter("copies > 1"),
        ids="count(*)",
        tasks="approx_count_distinct(task)",
    )
    if metrics["ids"] * _BROADCAST_HASH_BYTES > BROADCAST_BYTES.of(table.sparkSession):
        return aggregate(table, content, scope)

    duplicate_hashes = duplicate_hashes.select("_id_hash").hint("broadcast")
    aggregated = aggregate(
        rows.join(duplicate_hashes, "_id_hash", "left_semi"), content, scope
    )
    unique_rows = nullify_empty_cells(
        rows.join(duplicate_hashes, "_id_hash", "left_anti"), content
    )
    states = aggregated.union(
        unique_rows.selectExpr(
            *(_SINGLE_ROW_AGGREGATES.get(c, c) for c in aggregated.columns)
        )
    )
    # A table with only a few input partitions would leave most cores idle downstream.
    cores = table.sparkSession.sparkContext.defaultParallelism
    return states.repartition("id") if 0 < metrics["tasks"] <= cores / 2 else states


def _select_most_common_variants(
    rows: DataFrame, content: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    variant_aggs = aliased_columns(
        **_shared_content_aggregates(rows, content),
        _copies="count(*)",
        **_harvest_time_aggregates(rows, "harvested_at", "harvested_at"),
    )
    variants = (
        _filter_rows_with_id(rows, content)
        .groupBy(*scope, "id", "_fingerprint")
        .agg(*variant_aggs)
    )
    id_aggs = aliased_columns(
        **{
            column: f"max_by({column}, struct(_copies, _fingerprint))"
            for column in content
        },
        copies="sum(_copies)",
        variants="count(*)",
        **_harvest_time_aggregates(variants, "first_harvested_at", "last_harvested_at"),
    )
    return variants.groupBy(*scope, "id").agg(*id_aggs)


def _shared_content_aggregates(
    rows: DataFrame, content: Sequence[str]
) -> dict[str, str]:
    """Return aggregates for columns constant within a group, preferring ``min`` as the cheapest."""
    nested_columns = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, MapType | StructType)
    }
    return {
        column: f"first({column})" if column in nested_columns else f"min({column})"
        for column in content
    }


def _filter_rows_with_id(rows: DataFrame, content: Sequence[str]) -> DataFrame:
    rows_with_id = with_columns(
        rows.filter(is_filled("id")), _fingerprint=fingerprint(rows, content)
    )
    return nullify_empty_cells(rows_with_id, content)


def _harvest_time_aggregates(
    rows: DataFrame, earliest_column: str, latest_column: str
) -> dict[str, str]:
    if earliest_column not in rows.columns:
        return {}
    return {
        "first_harvested_at": f"min({earliest_column})",
        "last_harvested_at": f"max({latest_column})",
    }
