"""Detect skewed shuffles that send all rows for a hot key to a single task."""

from collections.abc import Callable, Iterator
from statistics import median
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from specimill.runtime.session import with_defaults
from specimill.runtime.settings import HOT_GROUP_ROWS

# Number of rows the tests generate for the hot key.
COPIES = 1000

# Disable auto-broadcast and partition coalescing so the plans match those of a large dataset.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1b",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    HOT_GROUP_ROWS.key: "25",
}


def create_large_scale_session(spark: SparkSession) -> SparkSession:
    session = with_defaults(spark.newSession())
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


def find_skewed_shuffles(job: Callable[[], DataFrame]) -> list[str]:
    """Run a job and describe the skewed shuffles in its result and in every table it writes."""
    skewed_shuffles = []
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args):
        skewed_shuffles.extend(_find_skew_in_plan(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        skewed_shuffles.extend(_find_skew_in_plan(job()))
    return skewed_shuffles


def _find_skew_in_plan(df: DataFrame) -> Iterator[str]:
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute()
    stack = [(plan, False)]
    while stack:
        node, is_split = stack.pop()
        node_name = node.nodeName()
        if node_name == "ShuffleQueryStage" and not is_split:
            sizes = [
                len(partition)
                for partition in node.execute().toJavaRDD().glom().collect()
            ]
            if max(sizes) - median(sizes) > 0.8 * COPIES:
                yield f"{max(sizes)} of {sum(sizes)} rows in {node.outputPartitioning()}"
        if node_name == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node_name.endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = map(node.children().apply, range(node.children().size()))
        has_skew_split = node_name == "AQEShuffleRead" and node.hasSkewedPartition()
        stack += [(child, has_skew_split) for child in children]
