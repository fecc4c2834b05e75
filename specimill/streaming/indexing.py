"""Streaming index updates. Both skip stale input, so replays and out-of-order data are safe."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from specimill.plans.republish import DatasetIndex
from specimill.plans.revise import RevisedIndex
from specimill.streaming.running import apply_batches_to_tables


def index_deliveries(deliveries: DataFrame, index: DatasetIndex) -> DataStreamWriter:
    """Index the latest valid version of each dataset as archives are delivered."""
    return apply_batches_to_tables(
        deliveries.writeStream, index.apply, index.documents, index.deliveries
    )


def index_revisions(revisions: DataFrame, index: RevisedIndex) -> DataStreamWriter:
    """Upsert and delete documents as revisions arrive."""
    return apply_batches_to_tables(
        revisions.writeStream, index.apply, index.index, index.quarantine
    )
