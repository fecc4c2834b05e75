"""Exact membership tests against a large key set, using a blocked Bloom filter before the join.

A key sets one bit in each of the eight words of one 512-bit block (Putze, Sanders and Singler,
2007). The filter is a table with a row per block, so building it is an aggregation and probing it
is a single broadcast lookup.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimill.functions.sql import (
    pushdown_barrier,
    with_columns,
    aliased_columns,
    struct_of,
)
from specimill.llm.corpus import unique_column_name
from specimill.runtime.settings import BROADCAST_BYTES
from specimill.runtime.workspace import materialize, materialize_with_metrics

_WORD_INDICES = range(8)
_BLOCK_BITS = 512
# Memory used per block in a broadcast hash table.
_BLOCK_BYTES = 128

# A task's hash table cannot spill. Fall back to a sort-merge join if the keys per partition would
# exceed _TABLE_BYTES, counting _ENTRY_BYTES of overhead per key.
_TABLE_BYTES = 128 << 20
_ENTRY_BYTES = 64


class BloomKeySet:
    """The set of distinct, non-null values in a single-column DataFrame.

    The filter size is capped at ``spark.specimill.broadcastBytes``. Larger key sets get fewer than
    ``bits_per_key``, which sends more false positives to the join but does not affect results.
    """

    def __init__(self, keys: DataFrame, bits_per_key: float = 16):
        spark = keys.sparkSession
        distinct_keys = keys.toDF("key").dropna().distinct()
        size = f"coalesce(sum(octet_length(string(key)) + {_ENTRY_BYTES}L), 0)"
        self._keys, metrics = materialize_with_metrics(
            distinct_keys, count="count(*)", size=size
        )
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._join = (
            "shuffle_hash"
            if metrics["size"] <= n_partitions * _TABLE_BYTES
            else "merge"
        )
        max_blocks = BROADCAST_BYTES.of(spark) // _BLOCK_BYTES
        self._n_blocks = max(
            1, min(max_blocks, math.ceil(metrics["count"] * bits_per_key / _BLOCK_BITS))
        )
        words = struct_of(
            **{f"word{n}": f"bit_or({_bit_mask('key', n)})" for n in _WORD_INDICES}
        )
        blocks_df = self._keys.groupBy(*aliased_columns(block=self._block("key"))).agg(
            *aliased_columns(words=words)
        )
        self._blocks = materialize(blocks_df, "bloom")

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Flag rows whose ``key`` column passes the Bloom filter. There are no false negatives."""
        block_col, words_col = (
            unique_column_name([*df.columns, output_col], name)
            for name in ("block", "words")
        )
        blocks_df = self._blocks.toDF(block_col, words_col).hint("broadcast")
        joined_df = df.join(
            blocks_df, F.expr(f"{self._block(key)} = {block_col}"), "left"
        )
        all_bits_set = " AND ".join(
            f"({words_col}.word{n} & {_bit_mask(key, n)}) != 0" for n in _WORD_INDICES
        )
        might_contain = f"coalesce({key} IS NOT NULL AND {all_bits_set}, false)"
        return with_columns(joined_df, **{output_col: might_contain}).drop(
            block_col, words_col
        )

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Flag rows whose ``key`` expression is in the key set.

        Only rows that pass the Bloom filter are shuffled, at the cost of scanning the input twice.
        """
        key_col, probe_col, match_col = (
            unique_column_name([*df.columns, output_col], name)
            for name in ("key", "passes", "listed")
        )
        probed_df = self.probe(
            with_columns(df, **{key_col: pushdown_barrier(key)}), key_col, probe_col
        )
        keys_df = self._keys.toDF(match_col).hint(self._join)
        candidates_df = probed_df.filter(probe_col).join(
            keys_df, F.expr(f"{key_col} = {match_col}"), "left"
        )
        combined_df = candidates_df.union(
            with_columns(probed_df.filter(f"NOT {probe_col}"), **{match_col: "NULL"})
        )
        return with_columns(
            combined_df, **{output_col: f"{match_col} IS NOT NULL"}
        ).drop(key_col, probe_col, match_col)

    def _block(self, key: str) -> str:
        return f"pmod(xxhash64({key}), {self._n_blocks})"


def _bit_mask(key: str, word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * word_index}) & 63))"
