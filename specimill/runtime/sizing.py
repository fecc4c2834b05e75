"""Size-based execution strategies: broadcast checks, hot key detection and repartitioning."""

import math
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.functions.sql import aliased_columns, with_output_columns
from specimill.runtime import files
from specimill.runtime.settings import BROADCAST_BYTES, GROUPING_BYTES, HOT_GROUP_ROWS
from specimill.runtime.workspace import materialize, materialize_with_metrics

# Expected number of sampled rows for a group exactly at the hot key threshold.
_SAMPLE_ROWS_AT_LIMIT = 200
# Per-row overhead in a broadcast table, excluding the values.
_ROW_OVERHEAD_BYTES = 256
# Estimated broadcast size of a result row, used until the actual size is measured.
_RESULT_BYTES = 2 * _ROW_OVERHEAD_BYTES
# Estimated Parquet bytes per record, and the maximum number of files worth a size lookup.
_STORED_ROW_BYTES = 100
_SMALL_INPUT_FILES = 16
# Text that fills at most this many tasks sorts in memory regardless of partitioning.
_SMALL_TASK_COUNT = 4


def fits_broadcast(df: DataFrame, row_bytes_expr: str) -> bool:
    """Return whether the sum of ``row_bytes_expr`` over ``df`` is within the broadcast limit."""
    total_bytes = df.selectExpr(f"sum({row_bytes_expr})").first()[0] or 0
    return total_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def is_small_input(dfs: Sequence[DataFrame]) -> bool:
    """Return whether the DataFrames' combined input files are small enough for a single task.

    Does not trigger a Spark job. A DataFrame with no input files has an unknown size and is not
    considered small.
    """
    input_files = [df.inputFiles() for df in dfs]
    if not all(input_files) or sum(map(len, input_files)) > _SMALL_INPUT_FILES:
        return False
    try:
        sizes = [files.size(unquote(path)) for paths in input_files for path in paths]
    except (OSError, ValueError):
        # Spark can read from file systems that Arrow cannot access.
        return False
    max_bytes = HOT_GROUP_ROWS.of(dfs[0].sparkSession) * _STORED_ROW_BYTES
    return None not in sizes and sum(sizes) <= max_bytes


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups that are too large for a single task."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return counts.filter(F.col("_rows") > HOT_GROUP_ROWS.of(df.sparkSession)).select(
        *keys
    )


def likely_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate hot keys from a sample. May include groups down to about half the threshold.

    The probability of missing a hot key is below 1e-14.
    """
    limit = HOT_GROUP_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max(limit, 1))
    counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(*aliased_columns(_rows="count(*)"))
    )
    return counts.filter(f"_rows > {fraction * limit / 2}").select(*keys)


def estimate_grouping_tasks(spark: SparkSession, text_bytes: int) -> int | None:
    """Estimate the task count to group text without spilling, or ``None`` if any count works."""
    tasks = text_bytes / GROUPING_BYTES.of(spark)
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(tasks / cores) * cores if tasks > _SMALL_TASK_COUNT else None


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, or let Spark choose the count."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def repartition_evenly(df: DataFrame, tasks: int = 1) -> DataFrame:
    """Repartition round-robin to balance rows that are small but expensive to process."""
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism))


def join_lookup(
    df: DataFrame, column: str, lookup: DataFrame, key_expr: str, broadcastable: bool
) -> DataFrame:
    """Add ``column`` by left-joining a two-column (key, value) lookup table with unique keys."""
    lookup = lookup.toDF("_key", column)
    lookup = lookup.hint("broadcast") if broadcastable else lookup
    return df.join(lookup, F.expr(f"({key_expr}) = _key"), "left").drop("_key")


def precompute_for_distinct_rows(
    transform: Callable[[DataFrame], DataFrame],
    source: DataFrame,
    shuffle_free: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Run ``transform`` once per distinct row and return a function that joins its added columns.

    The returned function accepts any DataFrame whose values in the columns of ``source`` all occur
    in ``source``. The results are materialized and measured, then broadcast if they fit. Otherwise
    a shuffle join is used, in which Spark splits skewed keys. A streaming source cannot be
    precomputed, so ``transform`` is returned unchanged.

    A ``shuffle_free`` transform is also returned unchanged if its results are too large to
    broadcast. Recomputing it for duplicate values avoids shuffling the wide input rows.
    """
    limit = BROADCAST_BYTES.of(source.sparkSession)
    if source.isStreaming or (
        shuffle_free and _estimate_distinct_rows(source) * _RESULT_BYTES > limit
    ):
        return transform
    transformed = transform(repartition_evenly(source.distinct()))
    added_columns = [
        column for column in transformed.columns if column not in source.columns
    ]
    key_expr, result_expr = (
        f"struct({', '.join(names)})" for names in (source.columns, added_columns)
    )
    size_expr = (
        f"coalesce(sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES}L), 0)"
    )
    results, metrics = materialize_with_metrics(transformed, size=size_expr)
    broadcastable = metrics["size"] <= limit
    if shuffle_free and not broadcastable:
        return transform

    def join_results(df: DataFrame) -> DataFrame:
        joined = join_lookup(
            df,
            "_result",
            results.selectExpr(key_expr, result_expr),
            key_expr,
            broadcastable,
        )
        return with_output_columns(
            df, joined, **{column: f"_result.{column}" for column in added_columns}
        )

    return join_results


def _estimate_distinct_rows(df: DataFrame) -> int:
    return df.selectExpr("approx_count_distinct(xxhash64(*))").first()[0]


def with_lookup_column(
    df: DataFrame,
    key_expr: str,
    apply_lookup: Callable[[DataFrame], DataFrame],
    column: str,
    broadcastable: bool,
) -> DataFrame:
    """Add ``column`` with the lookup result for each row's ``key_expr``.

    ``apply_lookup`` joins a DataFrame to the lookup tables on its ``_question`` key struct and adds
    the result as ``_answer``. With broadcast tables it is applied directly, without a shuffle.
    Otherwise a batch input is materialized so that upstream steps run only once, and only distinct
    keys are looked up, so the wide rows are shuffled once however many joins the lookup needs.
    """
    keyed = df.withColumn("_question", F.expr(key_expr))
    if broadcastable or df.isStreaming:
        joined = apply_lookup(keyed)
    else:
        keyed = materialize(keyed, "questions")
        results = apply_lookup(keyed.select("_question").distinct()).select(
            "_question", "_answer"
        )
        joined = keyed.join(materialize(results, "answers"), "_question", "left")
    return with_output_columns(df, joined, **{column: "_answer"})
