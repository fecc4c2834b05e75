"""Split documents into batches limited by document count and byte size.

Each batch boundary depends on the previous one, which a window function cannot express. Instead,
each task finds the boundaries by binary search over the cumulative document sizes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, with_output_columns
from specimill.runtime.tasks import map_arrays, group_batches_by_key


@dataclass(frozen=True)
class BatchLimits:
    """Per-batch count and size limits. A document larger than ``max_bytes`` gets its own batch."""

    max_documents: int = 1000
    max_bytes: int = 5 << 20

    def __post_init__(self) -> None:
        if self.max_documents < 1 or self.max_bytes < 1:
            raise ValueError("batch limits must be positive")


class BatchCounter:
    """Assigns batch numbers to a sequence of documents, keeping state across arrays of sizes."""

    def __init__(self, limits: BatchLimits):
        self._limits = limits
        self._batch = self._documents = self._bytes = 0

    def numbers(self, sizes: pa.Array) -> np.ndarray:
        """Return each document's batch number, starting a new batch before a limit is exceeded."""
        offsets = np.append(0, np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64))
        batch_numbers = np.empty(len(sizes), np.int64)
        start = 0
        while start < len(sizes):
            max_offset = int(offsets[start]) + self._limits.max_bytes - self._bytes
            end = int(np.searchsorted(offsets, max_offset, "right")) - 1
            end = min(end, start + self._limits.max_documents - self._documents)
            end = max(end, start + (self._documents == 0))
            batch_numbers[start:end] = self._batch
            self._documents += end - start
            self._bytes += int(offsets[end] - offsets[start])
            if end < len(sizes):
                self._batch, self._documents, self._bytes = self._batch + 1, 0, 0
            start = end
        return batch_numbers


def rebatch_documents(
    record_batches: Iterable[pa.RecordBatch], limits: BatchLimits
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows using their ``size`` column so that each Arrow batch is one document batch."""
    assign_batches = BatchCounter(limits).numbers
    numbered = (
        chunk.append_column("batch", pa.array(assign_batches(chunk["size"])))
        for chunk in record_batches
    )
    return (
        pa.concat_batches(list(chunks))
        for _, chunks in group_batches_by_key(numbered, "batch")
    )


def with_batch_numbers(documents: DataFrame, limits: BatchLimits) -> DataFrame:
    """Add a ``batch`` column, numbered from 0 within each existing partition, without a shuffle."""

    def assign_batches(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pa.array, map(BatchCounter(limits).numbers, sizes))

    return documents.withColumn(
        "batch", map_arrays("octet_length(doc)", assign_batches, "bigint")
    )


def assign_bulk_batches(
    documents: DataFrame,
    limits: BatchLimits,
    order_by: Sequence[str],
    num_shards: int = 64,
) -> DataFrame:
    """Add ``doc_bytes``, ``shard``, and the ``seq`` and ``batch`` of a document within its shard.

    All versions of a ``doc_id`` share a shard and are sorted by ``order_by``, so sending each
    shard's batches in order leaves the latest version in the index. The result does not depend on
    the input partitioning.
    """

    def assign_positions(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, shard_chunks in group_batches_by_key(
            map(pa.RecordBatch.from_struct_array, structs), "shard"
        ):
            counter, row_offset = BatchCounter(limits), 0
            for chunk in shard_chunks:
                fields = [
                    row_offset + np.arange(len(chunk)),
                    counter.numbers(chunk["doc_bytes"]),
                ]
                yield pa.StructArray.from_arrays(fields, ["seq", "batch"])
                row_offset += len(chunk)

    sharded = with_columns(
        documents,
        doc_bytes="bigint(octet_length(doc))",
        shard=f"int(pmod(xxhash64(doc_id), {num_shards}))",
    )
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", *order_by)
    position = map_arrays(
        "struct(shard, doc_bytes)",
        assign_positions,
        "struct<seq: bigint, batch: bigint>",
    )
    batched = ordered.withColumn("_place", position)
    return with_output_columns(sharded, batched, seq="_place.seq", batch="_place.batch")
