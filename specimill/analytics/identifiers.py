"""Reports on rows rejected by the id filter, to help publishers fix their data."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill.functions.sql import with_columns, aliased_columns
from specimill.functions.text import is_filled, empty_if_null
from specimill.operators.identity import stored_id_states
from specimill.runtime.workspace import materialize
from specimill.terms import CONTENT_COLUMNS


def id_conflicts(rows: DataFrame) -> DataFrame:
    """Report the differing columns and their most common values for each conflicting id."""
    conflicting_ids = materialize(
        stored_id_states(rows).filter("conflicting").select("id")
    )
    stack_args = ", ".join(
        f"'{column}', {empty_if_null(f'string({column})')}"
        for column in CONTENT_COLUMNS
    )
    value_counts = (
        rows.join(conflicting_ids, "id", "left_semi")
        .selectExpr(
            "id", f"stack({len(CONTENT_COLUMNS)}, {stack_args}) AS (column_name, value)"
        )
        .groupBy("id", "column_name", "value")
        .count()
    )
    agg_cols = aliased_columns(
        copies="sum(count)",
        distinct_values="count(*)",
        commonest_value="min_by(value, struct(-count, value))",
        commonest_rows="max(count)",
    )
    return (
        value_counts.groupBy("id", "column_name")
        .agg(*agg_cols)
        .filter("distinct_values > 1")
    )


def orphan_rows(core_rows: DataFrame, extensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return full extension rows with no valid core record, adding ``extension`` and ``reason``.

    The reason is BLANK_ID, NO_CORE, or CORE_DROPPED if the id's core rows conflict.
    """
    labelled = (
        table.withColumn("extension", F.lit(name)) for name, table in extensions.items()
    )
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
    core_ids = materialize(
        stored_id_states(core_rows).selectExpr("id AS coreid", "conflicting")
    )
    orphans = rows.filter(is_filled("coreid")).join(core_ids, "coreid", "left")
    orphans = with_columns(
        orphans.filter("conflicting IS NOT FALSE"),
        reason="if(conflicting, 'CORE_DROPPED', 'NO_CORE')",
    )
    blank_id_rows = with_columns(
        rows.filter(f"NOT {is_filled('coreid')}"), reason="'BLANK_ID'"
    )
    return orphans.drop("conflicting").unionByName(blank_id_rows)


def orphan_summary(orphans: DataFrame) -> DataFrame:
    """Count ``orphan_rows`` by extension and id, normalizing blank ids to the empty string."""
    normalized = with_columns(orphans, coreid="if(reason = 'BLANK_ID', '', coreid)")
    return normalized.groupBy("extension", "coreid", "reason").agg(
        *aliased_columns(row_count="count(*)", first_harvested_at="min(harvested_at)")
    )
