"""Exact substring deduplication with Aho-Corasick: remove passages seen in earlier documents.

The corpus is shuffled once, into shards of a few megabytes. Shards then exchange only hashes and
the text of duplicate passages:

1. *Filter.* A window's anchor (minimizer) is the minimum hash of the shorter n-grams inside it.
   Equal windows have equal anchors, and adjacent windows usually share one, so counting anchors
   filters out unique text at about one byte per word with no false negatives.
2. *Confirm.* Windows with duplicate anchors are counted across the whole corpus.
3. *Extract.* Windows that always occur consecutively are merged into a passage, keyed by its first
   occurrence. Its text is extracted there once and joined to the shards that contain it.
4. *Match.* Each shard compiles its passages into automata and streams its documents through them.
   Text is removed only when the words themselves match in this step.

A shard emits one record per distinct window regardless of its frequency. This avoids skew: even a
passage shared by a third of the corpus costs any task only a few records per shard, whatever its
length.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.llm import arrays
from specimill.llm.corpus import TEXT
from specimill.llm.parcels import PARCEL_SCHEMA, Post
from specimill.llm.texts import (
    TokenizedTexts,
    from_byte_buffer,
    make_list_array,
    join_with_spaces,
    make_struct_array,
)

# Number of n-grams considered when choosing a window's anchor.
_ANCHOR_CANDIDATES = 6

# The automata are traversed recursively and use about 60 bytes per character, so passages over the
# limit are split into overlapping chunks and words over the limit are replaced by their digest.
_WINDOWS_PER_PASSAGE = 256
_BYTES_PER_WORD = 80

# A passage is keyed by the shard of its first occurrence and its word index range in that shard.
_PASSAGE_KEY_COLUMNS = ["origin", "words"]
_PASSAGE_REQUEST_SCHEMA = "origin int, words bigint, target int"
_PASSAGE_SCHEMA = "origin int, words bigint, first_doc_id bigint, passage binary"
_CLEANED_DOC_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, copies bigint"""

_ANCHOR_DTYPE = np.dtype("u4")
# Per-shard summary of a window. ``follower`` is the next word's hash, or zero if that word varies
# or is missing.
_WINDOW_OCCURRENCE_DTYPE = np.dtype(
    [
        ("window", "u8"),
        ("follower", "u8"),
        ("doc_id", "i8"),
        ("at", "u4"),
        ("count", "u4"),
    ]
)
# Notifies a shard that one of its windows is duplicated, and where it first occurs.
_DUPLICATE_WINDOW_DTYPE = np.dtype(
    [("at", "u4"), ("origin", "u4"), ("count", "u8"), ("continues", "?")]
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    A window is ``window_words`` consecutive words, compared verbatim in the original input.
    Returns, for each input row, ``doc_id``, the remaining ``text`` (words are removed along with
    their trailing whitespace), ``n_words``, ``n_removed`` and the ``removed`` word index ranges.

    Null and short texts have no windows; null text is returned as an empty string. Rows with the
    same id do not affect each other, and null ids sort last. Other columns are dropped.
    """
    shards, n_shards = _shard_documents(docs, shard_bytes)
    router = Post.between(n_shards)

    def apply_per_shard(
        func: Callable, messages: DataFrame, schema: str, key_col: str = "target"
    ) -> DataFrame:
        cogrouped = shards.groupBy("shard").cogroup(messages.groupBy(key_col))
        return cogrouped.applyInArrow(
            lambda rows, received: func(_Shard(rows, window_words, router), received),
            schema,
        )

    def apply_per_target(
        func: Callable, messages: DataFrame, dtype: np.dtype, schema: str
    ) -> DataFrame:
        grouped = router.deliver(messages, dtype).groupBy("target")
        return grouped.applyInArrow(lambda received: func(router, received), schema)

    anchors = shards.groupBy("shard").applyInArrow(
        lambda rows: _list_anchors(_Shard(rows, window_words, router)), PARCEL_SCHEMA
    )
    duplicate_anchors = apply_per_target(
        _find_duplicate_anchors, anchors, _ANCHOR_DTYPE, PARCEL_SCHEMA
    )
    candidate_windows = apply_per_shard(
        _collect_candidate_windows,
        router.deliver(duplicate_anchors, _ANCHOR_DTYPE),
        PARCEL_SCHEMA,
    )
    duplicate_windows = apply_per_target(
        _confirm_duplicate_windows,
        candidate_windows,
        _WINDOW_OCCURRENCE_DTYPE,
        PARCEL_SCHEMA,
    )
    passage_requests = apply_per_target(
        _merge_windows_into_passages,
        duplicate_windows,
        _DUPLICATE_WINDOW_DTYPE,
        _PASSAGE_REQUEST_SCHEMA,
    )
    passage_keys = passage_requests.select(_PASSAGE_KEY_COLUMNS).distinct()
    passages = apply_per_shard(_quote_passages, passage_keys, _PASSAGE_SCHEMA, "origin")
    cleaned = apply_per_shard(
        lambda shard, shard_passages: _remove_flagged_words(
            shard, _flag_duplicate_words(shard, shard_passages, shard_bytes // 4)
        ),
        passage_requests.join(passages, _PASSAGE_KEY_COLUMNS).drop(
            *_PASSAGE_KEY_COLUMNS
        ),
        _CLEANED_DOC_SCHEMA,
    )
    return with_columns(cleaned, copies="explode(sequence(1, copies))").drop("copies")


def _shard_documents(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return distinct rows with their ``copies`` count and ``shard``, and the number of shards.

    Shards stay balanced even when ids or texts repeat.
    """
    rows = docs.select(*aliased_columns(doc_id="bigint(doc_id)", text=TEXT))
    sizes = rows.select(
        *aliased_columns(row="xxhash64(doc_id, text)", size="octet_length(text) + 32L")
    )
    distinct = sizes.groupBy("row").agg(
        *aliased_columns(size="max(size)", copies="count(*)")
    )
    total_bytes, max_copies = distinct.selectExpr("sum(size)", "max(copies)").first()
    if max_copies == 1:
        rows = with_columns(rows, copies="1L")
    else:
        rows = rows.groupBy("doc_id", "text").agg(*aliased_columns(copies="count(*)"))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil((total_bytes or 0) / shard_bytes))
    return (
        with_columns(rows, shard=f"int(pmod(xxhash64(doc_id, text), {n_shards}))"),
        n_shards,
    )


class _Shard:
    """A shard's documents, sorted deterministically so word indices are stable across passes."""

    def __init__(self, rows: pa.Table, window_words: int, router: Post):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.doc_ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.words = TokenizedTexts(self.rows["text"].combine_chunks())
        self.width, self.post = window_words, router

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, positions, "right") - 1

    @cached_property
    def word_hashes(self) -> np.ndarray:
        vocabulary = self.words.encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[self.words.encoded.indices.to_numpy()]

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and anchor of each run of windows that share an anchor.

        The upper 32 bits of an anchor identify the bucket in which it is counted.
        """
        n_candidates = min(_ANCHOR_CANDIDATES, (self.width + 1) // 2)
        min_hashes = arrays.rolling_hashes(
            self.word_hashes, self.width - n_candidates + 1
        )
        for _ in range(n_candidates - 1):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        starts = arrays.window_starts(self.words.offsets, self.width)
        runs = arrays.run_offsets(
            min_hashes[starts], arrays.parent_indices(self.words.offsets)[starts]
        )
        starts = starts[runs[:-1]]
        return (
            starts,
            np.diff(runs),
            arrays.mix_hashes(min_hashes[starts]) % (self.post.n_shards << 32),
        )

    def line(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined as input for the automata, and the offset of every space."""
        words = self.words.strings()
        is_long = pc.greater(pc.binary_length(words), _BYTES_PER_WORD)
        if is_long.true_count:
            digests = [
                hashlib.sha256(word.as_buffer()) for word in words.filter(is_long)
            ]
            placeholders = pa.array([f"\t{digest.hexdigest()}" for digest in digests])
            words = pc.replace_with_mask(words, is_long, placeholders)
        return join_with_spaces(words)


def _list_anchors(shard: _Shard) -> pa.Table:
    """Emit each anchor once, or twice if it is duplicated within the shard."""
    anchors, counts = np.unique(shard.stretches()[2], return_counts=True)
    anchors = np.repeat(anchors, np.minimum(counts, 2))
    return shard.post.pack(anchors >> 32, shard.number, anchors.astype(_ANCHOR_DTYPE))


def _find_duplicate_anchors(router: Post, messages: pa.Table) -> pa.Table:
    shard_ids, anchors = router.unpack(messages, _ANCHOR_DTYPE)
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    is_duplicate = counts[inverse] > 1
    return router.pack(
        shard_ids[is_duplicate], messages["target"][0].as_py(), anchors[is_duplicate]
    )


def _collect_candidate_windows(shard: _Shard, suspects: pa.Table) -> pa.Table:
    """Emit one occurrence record for each distinct window with a duplicate anchor."""
    buckets, low_bits = shard.post.unpack(suspects, _ANCHOR_DTYPE)
    starts, sizes, anchors = shard.stretches()
    is_candidate = (
        arrays.find_in_sorted(
            anchors, np.sort(buckets.astype(np.uint64) << 32 | low_bits)
        )
        >= 0
    )
    positions = arrays.concat_ranges(starts[is_candidate], sizes[is_candidate])
    buckets = np.repeat(anchors[is_candidate] >> 32, sizes[is_candidate])

    window_hashes = arrays.rolling_hashes(shard.word_hashes, shard.width)[positions]
    order = np.argsort(window_hashes, kind="stable")
    positions = positions[order]
    buckets = buckets[order]
    window_hashes = window_hashes[order]
    next_word_hashes = np.append(shard.word_hashes, np.uint64(0))
    next_word_hashes[shard.words.offsets] = 0
    runs = arrays.run_offsets(window_hashes)
    run_starts = runs[:-1]
    fields = (
        window_hashes[run_starts],
        _common_value_per_run(next_word_hashes[positions + shard.width], run_starts),
        shard.doc_ids[shard.row_at(positions[run_starts])],
        positions[run_starts],
        np.diff(runs),
    )
    return shard.post.pack(
        buckets[run_starts],
        shard.number,
        np.rec.fromarrays(fields, _WINDOW_OCCURRENCE_DTYPE),
    )


def _confirm_duplicate_windows(router: Post, messages: pa.Table) -> pa.Table:
    """Notify each shard that contains an occurrence of a window other than its first."""
    shard_ids, occurrences = router.unpack(messages, _WINDOW_OCCURRENCE_DTYPE)
    order = np.lexsort((shard_ids, occurrences["doc_id"], occurrences["window"]))
    shard_ids = shard_ids[order]
    occurrences = occurrences.take(order)
    runs = arrays.run_offsets(occurrences["window"])
    run_starts = runs[:-1]
    counts = np.add.reduceat(occurrences["count"].astype(np.uint64), run_starts)
    has_same_next_word = _common_value_per_run(occurrences["follower"], run_starts) != 0

    is_duplicate = ~arrays.run_start_mask(occurrences["window"]) | (
        occurrences["count"] > 1
    )
    window_idx = arrays.parent_indices(runs)[is_duplicate]
    first_idx = run_starts[window_idx]
    fields = (
        occurrences["at"][first_idx],
        shard_ids[first_idx],
        counts[window_idx],
        has_same_next_word[window_idx],
    )
    duplicates = np.rec.fromarrays(fields, _DUPLICATE_WINDOW_DTYPE)
    # Sort so that adjacent records differ in one byte, which improves shuffle compression.
    order = np.lexsort((duplicates["at"], duplicates["origin"]))
    return router.pack(
        shard_ids[is_duplicate][order],
        messages["target"][0].as_py(),
        duplicates.take(order),
    )


def _merge_windows_into_passages(router: Post, messages: pa.Table) -> pa.Table:
    """Merge a shard's duplicate windows into passages that only ever occur in full.

    Two adjacent windows are merged if the first is always followed by the same word and their
    counts are equal, since the second then never occurs without the first either. As a result,
    all shards that contain a passage derive the same key for it.
    """
    _, duplicates = router.unpack(messages, _DUPLICATE_WINDOW_DTYPE)
    duplicates = duplicates.take(np.lexsort((duplicates["at"], duplicates["origin"])))
    positions = duplicates["at"].astype(np.int64)
    break_counts = arrays.sizes_to_offsets(~duplicates["continues"])[:-1]
    n_skipped = positions - np.arange(len(positions))
    chunk_ids = positions // _WINDOWS_PER_PASSAGE
    runs = arrays.run_offsets(
        duplicates["origin"], duplicates["count"], break_counts, n_skipped, chunk_ids
    )
    return pa.table(
        {
            "origin": duplicates["origin"][runs[:-1]].astype(np.int32),
            "words": positions[runs[:-1]] * _WINDOWS_PER_PASSAGE + np.diff(runs) - 1,
            "target": pa.repeat(messages["target"][0], len(runs) - 1),
        }
    )


def _quote_passages(shard: _Shard, names: pa.Table) -> pa.Table:
    starts, n_extra_windows = np.divmod(names["words"].to_numpy(), _WINDOWS_PER_PASSAGE)
    ends = starts + n_extra_windows + shard.width
    line, space_offsets = shard.line()
    passage_texts = [
        line[start : end + 1]
        for start, end in zip(space_offsets[starts], space_offsets[ends])
    ]
    with_doc_ids = names.append_column(
        "first_doc_id", pa.array(shard.doc_ids[shard.row_at(starts)])
    )
    return with_doc_ids.append_column("passage", pa.array(passage_texts, pa.binary()))


def _flag_duplicate_words(
    shard: _Shard, passages: pa.Table, automaton_bytes: int
) -> np.ndarray:
    """Return a mask of the words covered by a passage from an earlier document."""
    line, space_offsets = shard.line()
    patterns = passages["passage"].combine_chunks()
    matches = np.fromiter(
        _find_pattern_matches(line, patterns, automaton_bytes), np.dtype("i8, i8")
    )
    ends = np.searchsorted(space_offsets, matches["f0"])
    passage_idx = matches["f1"]
    starts = ends - (pc.count_substring(patterns, " ").to_numpy()[passage_idx] - 1)
    row_idx = shard.row_at(starts)
    is_later = shard.doc_ids[row_idx] > passages["first_doc_id"].to_numpy()[passage_idx]
    is_duplicate = is_later & (ends <= shard.words.offsets[row_idx + 1])
    return arrays.coverage_mask(
        starts[is_duplicate], ends[is_duplicate], len(shard.words)
    )


def _find_pattern_matches(
    line: bytes, patterns: pa.Array, automaton_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield (last byte offset, pattern index) for every match of any pattern."""
    # Latin-1 maps each byte to one character, keeping offsets in bytes and state fan-out low.
    text = line.decode("latin-1")
    for chunk in arrays.slice_by_weight(
        pc.binary_length(patterns).to_numpy(), automaton_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_idx, pattern in enumerate(patterns[chunk].to_pylist(), chunk.start):
            automaton.add_word(pattern.decode("latin-1"), pattern_idx)
        automaton.make_automaton()
        yield from automaton.iter(text)


def _remove_flagged_words(shard: _Shard, removed: np.ndarray) -> pa.Table:
    words = shard.words
    removed_idx = np.flatnonzero(removed)
    word_rows = shard.row_at(removed_idx)
    runs = arrays.run_offsets(word_rows, removed_idx - np.arange(len(removed_idx)))
    range_rows = word_rows[runs[:-1]]
    starts = removed_idx[runs[:-1]]
    ends = removed_idx[runs[1:] - 1] + 1
    range_offsets = np.searchsorted(range_rows, np.arange(len(words.offsets)))

    start_bytes = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    end_bytes = np.minimum(next_word_starts, words.text_offsets[range_rows + 1])
    remaining_bytes = words.data[
        ~arrays.coverage_mask(start_bytes, end_bytes, len(words.data))
    ]
    offsets = (
        words.text_offsets
        - arrays.sizes_to_offsets(end_bytes - start_bytes)[range_offsets]
    )
    ranges = make_struct_array(
        start=starts - words.offsets[range_rows], end=ends - words.offsets[range_rows]
    )
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "text": from_byte_buffer(remaining_bytes, offsets),
            "n_words": np.diff(words.offsets),
            "n_removed": arrays.count_per_sequence(removed, words.offsets),
            "removed": make_list_array(range_offsets, ranges),
            "copies": shard.rows["copies"],
        }
    )


def _common_value_per_run(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return each run's value if all of its elements are equal, otherwise zero."""
    run_min = np.minimum.reduceat(values, run_starts)
    return run_min * (run_min == np.maximum.reduceat(values, run_starts))
