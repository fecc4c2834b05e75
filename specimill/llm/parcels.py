"""Batched shuffle between numbered shards, for records too small to justify a row each.

Each shard packs all its records for one target into a single row (a parcel). With very many shards
this degrades to about one row per record, so shards are grouped and the records for each pair of
groups are repacked in an intermediate shuffle. Each task then emits about ``sqrt(n_shards)`` rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns
from specimill.llm import arrays
from specimill.llm.texts import to_byte_buffer, from_byte_buffer

PARCEL_SCHEMA = "target int, source int, members binary, records binary"

# Up to this many shards, one row per target is cheaper than a second shuffle of the records.
MOST_DIRECT = 8192

# Dtype of a shard's index within its group.
_MEMBER_DTYPE = np.dtype("u2")


@dataclass(frozen=True)
class Post:
    """Routes packed records between ``n_shards`` shards, in groups of ``group_size``."""

    n_shards: int
    group_size: int

    @classmethod
    def between(cls, n_shards: int) -> "Post":
        return cls(n_shards, 1 if n_shards <= MOST_DIRECT else math.isqrt(n_shards) + 1)

    def pack(self, targets: np.ndarray, source: int, records: np.ndarray) -> pa.Table:
        """Pack one shard's records into ``PARCEL_SCHEMA`` rows, given each record's target."""
        return self._packed(*np.divmod(targets, self.group_size), source, records)

    def deliver(self, packed_df: DataFrame, dtype: np.dtype) -> DataFrame:
        """Repack rows as needed so that each ``target`` is a single shard rather than a group."""
        if self.group_size == 1:
            return packed_df

        def repack(group_rows: pa.Table) -> pa.Table:
            sources, members, records = self._opened(group_rows, dtype)
            targets = group_rows["target"][0].as_py() * self.group_size + members
            source_group = group_rows["source_group"][0].as_py()
            return self._packed(
                targets, sources % self.group_size, source_group, records
            )

        grouped = with_columns(packed_df, source_group=f"source DIV {self.group_size}")
        return grouped.groupBy("target", "source_group").applyInArrow(
            repack, PARCEL_SCHEMA
        )

    def unpack(
        self, packed_rows: pa.Table, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack rows from ``deliver``, returning each record's source shard and the records."""
        groups, members, records = self._opened(packed_rows, dtype)
        return groups * self.group_size + members, records

    def _packed(
        self, targets: np.ndarray, members: np.ndarray, source: int, records: np.ndarray
    ) -> pa.Table:
        order = np.argsort(targets, kind="stable")
        targets = targets[order].astype(np.int32)
        target_offsets = arrays.run_offsets(targets)

        def serialize_by_target(values: np.ndarray, itemsize: int) -> pa.Array:
            return from_byte_buffer(
                values.take(order).view(np.uint8),
                target_offsets * itemsize,
                pa.binary(),
            )

        member_bytes = _MEMBER_DTYPE.itemsize if self.group_size > 1 else 0
        return pa.table(
            {
                "target": targets[target_offsets[:-1]],
                "source": np.full(len(target_offsets) - 1, source, np.int32),
                "members": serialize_by_target(
                    members.astype(_MEMBER_DTYPE), member_bytes
                ),
                "records": serialize_by_target(np.asarray(records), records.itemsize),
            }
        )

    def _opened(self, packed_rows: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, ...]:
        data, offsets = to_byte_buffer(packed_rows["records"].combine_chunks())
        sources = np.repeat(
            packed_rows["source"].to_numpy(), np.diff(offsets) // dtype.itemsize
        )
        if self.group_size == 1:
            return sources, np.zeros_like(sources), data.view(dtype)
        members = to_byte_buffer(packed_rows["members"].combine_chunks())[0].view(
            _MEMBER_DTYPE
        )
        return sources, members.astype(np.int32), data.view(dtype)
