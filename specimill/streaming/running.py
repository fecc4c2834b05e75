"""Helpers for running streaming queries and replaying a stored table for backfills."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from specimill.functions.sql import with_columns
from specimill.runtime import files
from specimill.sinks.table import KeyedTable

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def apply_batches_to_tables(
    writer: DataStreamWriter,
    apply_batch: Callable[[DataFrame], None],
    *tables: KeyedTable,
) -> DataStreamWriter:
    """Apply each micro-batch to ``tables``, first deleting parts the previous batch superseded."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        for table in tables:
            table.remove_own_superseded()
        apply_batch(batch_df)

    return writer.foreachBatch(process_batch)


def upsert_stream(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregation by upserting only the changed rows.

    Each row holds its group's running totals, so reprocessing a batch is idempotent.
    """
    writer = updates.writeStream.outputMode("update")
    return apply_batches_to_tables(
        writer, lambda batch_df: table.commit(table.stage(batch_df)), table
    )


def catch_up(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    with _use_state_store_defaults(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for any config keys the caller has not set."""
    # State is never repartitioned, so its partitions should match the cluster from the start.
    defaults = STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Replay:
    """Replays a table as a file stream by moving one batch at a time into the source directory."""

    stream: DataFrame
    folder: str

    @classmethod
    def of(
        cls, df: DataFrame, folder: str, num_batches: int, hash_columns: Sequence[str]
    ) -> "Replay":
        """Split rows into batches by hashing ``hash_columns``, so arrival order is arbitrary."""
        batched_df = with_columns(
            df, batch=f"pmod(xxhash64({', '.join(hash_columns)}), {num_batches})"
        )
        batched_df.write.partitionBy("batch").parquet(files.join(folder, "waiting"))
        files.make_folder(files.join(folder, "inbox"))
        reader = df.sparkSession.readStream.schema(df.schema)
        return cls(
            reader.parquet(files.join(folder, "inbox"), recursiveFileLookup=True),
            folder,
        )

    def deliver(self, batch_id: int) -> None:
        pending_dir = files.join(self.folder, "waiting", f"batch={batch_id}")
        inbox_dir = files.join(self.folder, "inbox", str(batch_id))
        if not files.exists(pending_dir):
            self.stream.sparkSession.createDataFrame(
                [], self.stream.schema
            ).write.parquet(inbox_dir)
        files.make_folder(inbox_dir)
        for name in files.children(pending_dir):
            files.move(files.join(pending_dir, name), files.join(inbox_dir, name))
