"""Token alignment between two tokenizers on the same texts, for cross-vocabulary
distillation.

Tokens from A and B are *linked* if their byte ranges overlap, and a shared end offset closes a
*group*. Each block of documents is aligned with a vectorized two-pointer merge: every document has
an A and a B pointer, each step emits one link per document and advances past whichever token ends
first, and finished documents are removed from the pointer array.

Tokenizing costs far more than merging, so ids are materialized once and re-merged for each result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.llm import arrays
from specimill.llm.corpus import TEXT, split_into_blocks
from specimill.llm.texts import to_byte_buffer, from_byte_buffer
from specimill.llm.vocabularies import TokenizerPair
from specimill.runtime.settings import BROADCAST_BYTES
from specimill.runtime.workspace import materialize

# Repeated words are encoded once per block, so larger blocks save more work.
_ENCODING_BLOCK_BYTES = 4 << 20
# Split long documents into merge lanes of about this many tokens to avoid stragglers.
_LANE_TOKENS = 50
# Memory used per id pair while building the broadcast.
_PAIR_BYTES = 64

_PAIR_KEY = "shiftleft(bigint(a_id), 32) | b_id"
_LINKS_SCHEMA = """doc_id bigint, group_no bigint, a_index bigint, b_index bigint, a_id int, b_id int,
    start bigint, end bigint"""
_AGREEMENT_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    n_best bigint, count_sum bigint, groups string"""


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> "TokenAlignment":
    """Encode each full text, prefixed with a space, with both tokenizers and count linked id pairs.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte
    for byte. Rows are counted independently, including duplicates and rows with a null id. Other
    columns are dropped, and empty input produces empty results.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizers.encoder()
        for batch in batches:
            for block in split_into_blocks(batch["text"], _ENCODING_BLOCK_BYTES):
                columns = [batch["doc_id"][block], *encode(batch["text"][block])]
                yield pa.record_batch(columns, ["doc_id", "a_ids", "b_ids"])

    texts = docs.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT))
    tokens = texts.mapInArrow(
        encode_batches, "doc_id bigint, a_ids binary, b_ids binary"
    )
    tokens = materialize(
        with_columns(tokens, row="monotonically_increasing_id()"), "tokens"
    )
    token_sizes = [
        pc.binary_length(token_bytes).to_numpy() for token_bytes in tokenizers.spellings
    ]
    return TokenAlignment(tokens, _Merger(tokenizers.id_type, *token_sizes))


class TokenAlignment:
    """The results of ``align_tokens``."""

    def __init__(self, tokens: DataFrame, merger: "_Merger"):
        self._tokens, self._merger = tokens, merger

    def links(self) -> DataFrame:
        """Return one row per link: ``doc_id``, ``group_no``, the index and id of both tokens, and
        the ``start`` and ``end`` byte offsets of their overlap in the space-prefixed text.
        """
        return self._merger.map(self._tokens, _list_links, _LINKS_SCHEMA)

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per linked ``a_id`` and ``b_id`` pair, with its corpus-wide count in ``links``.

        ``is_best`` flags the most frequently linked A token for each B token, including ties.
        """
        partial_counts = self._merger.map(
            self._tokens, _count_pairs, "pair bigint, links bigint"
        )
        id_cols = aliased_columns(
            a_id="int(shiftright(pair, 32))", b_id="int(pair & 4294967295)"
        )
        counts = partial_counts.groupBy(*id_cols).agg(
            *aliased_columns(links="sum(links)")
        )
        # Each window partition is bounded by the size of A's vocabulary.
        is_best = "links = max(links) OVER (PARTITION BY b_id)"
        return materialize(with_columns(counts, is_best=is_best), "pairs")

    def agreement(self) -> DataFrame:
        """Return per-row alignment statistics, scored against corpus-wide pair counts.

        The output has ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
        whose pair has ``is_best`` set), ``count_sum`` (the sum of pair counts over all links) and
        ``groups`` (decimal ids formatted as ``a1,a2|b1;a3|b2,b3``).

        The most frequent pairs are sent to the tasks, up to the broadcast limit. The rest are too
        rare to cause key skew and are looked up with a join.
        """
        pairs = self.pairs.select(*aliased_columns(pair=_PAIR_KEY), "links", "is_best")
        min_links = _min_links_to_broadcast(pairs)
        frequent_pairs = pairs.filter(f"links >= {min_links}").toArrow().sort_by("pair")
        pair_index = _PairCountIndex(
            *(column.to_numpy() for column in frequent_pairs.columns)
        )
        tokens = with_columns(self._tokens, n_best="0L", count_sum="0L")
        if min_links > 1:
            rare_links = self._merger.map(
                self._tokens, pair_index.others, "row bigint, pair bigint"
            )
            sums = rare_links.join(
                pairs.filter(f"links < {min_links}"), "pair"
            ).groupBy("row")
            sums = sums.agg(
                *aliased_columns(n_best="count_if(is_best)", count_sum="sum(links)")
            )
            tokens = self._tokens.join(sums, "row", "left").fillna(
                0, ["n_best", "count_sum"]
            )
        id_strings = pa.array(
            [f"{token_id}," for token_id in range(self._merger.n_ids)]
        )
        summarize = partial(_compute_agreement, known=pair_index, numerals=id_strings)
        return self._merger.map(tokens, summarize, _AGREEMENT_SCHEMA)


def align_token_offsets(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the A and B token indices of every link, in order, and whether it closes a group.

    ``a_ends`` and ``b_ends`` are byte offsets into the concatenated documents. ``a_offsets`` holds
    the index of each document's first A token.
    """
    a_starts = np.append(0, a_ends)
    b_starts = np.append(0, b_ends)
    # A lane can start at any token boundary shared by A and B, such as the start of a document.
    a_lanes = np.union1d(a_offsets, np.arange(0, len(a_ends), _LANE_TOKENS))
    b_lanes = arrays.find_in_sorted(a_starts[a_lanes], b_starts)
    a_lanes = a_lanes[b_lanes >= 0]
    b_lanes = b_lanes[b_lanes >= 0]
    state = np.stack([a_lanes[:-1], b_lanes[:-1], a_lanes[1:]])

    # The pointer sum strictly increases with each link, so it gives an ordered output slot.
    a_by_slot = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    is_group_end = np.zeros(len(a_by_slot), bool)
    while state.size:
        a, b, stop = state
        slot, end_diff = a + b, a_ends[a] - b_ends[b]
        a_by_slot[slot], is_group_end[slot] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        if not (is_active := a < stop).all():
            state = state.compress(is_active, axis=1)
    used_slots = np.flatnonzero(a_by_slot >= 0)
    a = a_by_slot[used_slots].astype(np.int64)
    return a, used_slots - a, is_group_end[used_slots]


class _AlignmentBlock:
    """A batch of materialized rows, with tokens and links indexed consecutively across rows."""

    def __init__(self, rows: pa.RecordBatch, merger: "_Merger"):
        self.rows = rows
        self.a_ids, self.a_offsets = merger.unpacked(rows["a_ids"])
        self.b_ids, self.b_offsets = merger.unpacked(rows["b_ids"])
        self.a_ends = np.cumsum(merger.a_sizes.take(self.a_ids))
        self.b_ends = np.cumsum(merger.b_sizes.take(self.b_ids))
        self.a, self.b, self.closes = align_token_offsets(
            self.a_ends, self.b_ends, self.a_offsets
        )
        self.link_offsets = np.searchsorted(self.a, self.a_offsets)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct id pairs and each link's index into them."""
        encoded = pa.array(
            self.a_ids[self.a] << 32 | self.b_ids[self.b]
        ).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

    def sums(self, link_values: np.ndarray) -> np.ndarray:
        """Sum per-link values by row."""
        return np.diff(arrays.sizes_to_offsets(link_values)[self.link_offsets])


@dataclass(frozen=True)
class _Merger:
    """Unpacks and aligns materialized ids using the byte length of each A and B token."""

    id_type: np.dtype
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    @property
    def n_ids(self) -> int:
        return max(len(self.a_sizes), len(self.b_sizes))

    def unpacked(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(packed)
        return (
            data.view(self.id_type).astype(np.int64),
            offsets // self.id_type.itemsize,
        )

    def map(
        self, tokens: DataFrame, func: Callable[[_AlignmentBlock], dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each aligned block and return its output columns as a DataFrame."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in split_into_blocks(batch["a_ids"]):
                    yield pa.record_batch(func(_AlignmentBlock(batch[block], self)))

        return tokens.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class _PairCountIndex:
    """Sorted id pairs with their corpus-wide counts and ``is_best`` flags."""

    pairs: np.ndarray
    links: np.ndarray
    is_best: np.ndarray

    def sums(self, block: _AlignmentBlock) -> list[np.ndarray]:
        """Return each row's ``n_best`` and ``count_sum`` over links whose pair is in the index."""
        distinct_pairs, inverse = block.pairs()
        indices = arrays.find_in_sorted(distinct_pairs, self.pairs)
        values = np.zeros((2, len(distinct_pairs)), np.int64)
        values[:, indices >= 0] = [
            col[indices[indices >= 0]] for col in (self.is_best, self.links)
        ]
        return [block.sums(pair_values.take(inverse)) for pair_values in values]

    def others(self, block: _AlignmentBlock) -> dict:
        """Return the row id and pair of every link whose pair is not in the index."""
        distinct_pairs, inverse = block.pairs()
        is_missing = (arrays.find_in_sorted(distinct_pairs, self.pairs) < 0)[inverse]
        row_ids = block.rows["row"].take(
            arrays.parent_indices(block.link_offsets)[is_missing]
        )
        return {"row": row_ids, "pair": distinct_pairs[inverse[is_missing]]}


def _min_links_to_broadcast(pairs: DataFrame) -> int:
    """Return a power-of-two link count such that pairs at or above it fit the broadcast limit."""
    capacity = BROADCAST_BYTES.of(pairs.sparkSession) // _PAIR_BYTES
    histogram = (
        pairs.groupBy(*aliased_columns(digits="length(bin(links))")).count().collect()
    )
    for bit_length, count in sorted(histogram, reverse=True):
        capacity -= count
        if capacity < 0:
            return 1 << bit_length
    return 1


def _count_pairs(block: _AlignmentBlock) -> dict:
    distinct_pairs, inverse = block.pairs()
    return {"pair": distinct_pairs, "links": np.bincount(inverse)}


def _list_links(block: _AlignmentBlock) -> dict:
    row_indices = arrays.parent_indices(block.link_offsets)
    ends = np.append(0, np.minimum(block.a_ends[block.a], block.b_ends[block.b]))
    group_ids = arrays.sizes_to_offsets(block.closes)
    first_link = block.link_offsets[row_indices]
    return {
        "doc_id": block.rows["doc_id"].take(row_indices),
        "group_no": group_ids[:-1] - group_ids[first_link],
        "a_index": block.a - block.a_offsets[row_indices],
        "b_index": block.b - block.b_offsets[row_indices],
        "a_id": block.a_ids[block.a].astype(np.int32),
        "b_id": block.b_ids[block.b].astype(np.int32),
        "start": ends[:-1] - ends[first_link],
        "end": ends[1:] - ends[first_link],
    }


def _compute_agreement(
    block: _AlignmentBlock, known: _PairCountIndex, numerals: pa.Array
) -> dict:
    n_best, count_sum = known.sums(block)
    return {
        "doc_id": block.rows["doc_id"],
        "n_a": np.diff(block.a_offsets),
        "n_b": np.diff(block.b_offsets),
        "n_groups": block.sums(block.closes),
        "n_links": np.diff(block.link_offsets),
        "n_best": n_best + block.rows["n_best"].to_numpy(),
        "count_sum": count_sum + block.rows["count_sum"].to_numpy(),
        "groups": _format_groups(block, numerals),
    }


def _format_groups(block: _AlignmentBlock, numerals: pa.Array) -> pa.Array:
    """Format each row's groups. ``numerals`` maps each id to its decimal string plus a comma."""
    a_groups, b_groups = (
        np.append(0, side[block.closes] + 1) for side in (block.a, block.b)
    )
    a_stops = a_groups[1:] + b_groups[:-1]
    b_stops = a_groups[1:] + b_groups[1:]
    b_mask = arrays.coverage_mask(a_stops, b_stops, len(block.a_ids) + len(block.b_ids))
    ids = np.empty(len(b_mask), np.int64)
    ids[np.flatnonzero(~b_mask)], ids[np.flatnonzero(b_mask)] = block.a_ids, block.b_ids

    id_bytes, offsets = to_byte_buffer(numerals.take(ids))
    output = id_bytes.copy()
    output[offsets[a_stops] - 1], output[offsets[b_stops] - 1] = ord("|"), ord(";")
    return pc.ascii_rtrim(
        from_byte_buffer(output, offsets[block.a_offsets + block.b_offsets]), ";"
    )
