"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. An inverted index from (position, byte) to fingerprints counts the matching bytes of
each pair, and the Hamming distance is computed only for pairs that reach that threshold.

With a single global index, each posting list would hold 1/256 of the corpus. Fingerprints are
therefore first bucketed into *cells*, one for each combination of the first few bytes a pair could
match on, and each cell indexes the subsequent positions. Oversized cells are split into *tiles*
that can run in separate tasks. Tasks emit a spanning forest instead of every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns, struct_of
from specimill.llm import arrays
from specimill.llm.corpus import (
    DOCUMENT_KEY,
    map_text_blocks,
    unique_column_name,
    rebatch_by_group,
)
from specimill.llm.texts import TokenizedTexts, join_with_spaces
from specimill.operators.components import single_graph_components
from specimill.runtime.workspace import materialize, materialize_with_count, scratch

_SEED = 42
_BYTES = 8
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)

# Approximate maximum posting list length for unrelated fingerprints. Sets the cell granularity.
_POSTING_LENGTH = 8
# Number of byte matches a task counts per batch.
_BIT_COUNT_BATCH_SIZE = 2_000_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    The fingerprint is the bitwise majority of the XXH64 hashes of the text's word shingles, after
    ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle, and a null text or
    one with no words has fingerprint zero. Fingerprints within ``max_distance`` bits are connected.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its
    ids are null. Other columns are dropped.
    """
    with scratch(docs.sparkSession) as persist:
        fingerprints = materialize(
            _fingerprint_documents(docs, shingle_words), "fingerprints"
        )
        grouped = fingerprints.join(
            materialize(_find_group_representatives(fingerprints, max_distance)),
            "fingerprint",
        )
        columns = ("document.doc_id", "fingerprint", "leader.doc_id AS component_id")
        return persist(grouped.selectExpr(*columns), "groups")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the earliest row of each ``near_duplicate_groups`` group, unchanged.

    Exactly one row is kept per group, even if that row has exact duplicates.
    """
    with scratch(docs.sparkSession) as persist:
        representatives = _find_group_representatives(
            _fingerprint_documents(docs, shingle_words), max_distance
        )
        representatives = persist(
            representatives.filter("leader = earliest").select("leader"), "leaders"
        )
    key_col = unique_column_name(docs.columns, "key")
    row_num_col = unique_column_name(docs.columns, "copy")
    non_text_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() != "text"
    ]
    tiebreaker = f"xxhash64(string(struct({', '.join(non_text_cols)})))"
    keyed = with_columns(docs, **{key_col: DOCUMENT_KEY})
    numbered = with_columns(
        keyed,
        **{
            row_num_col: f"row_number() OVER (PARTITION BY {key_col} ORDER BY {tiebreaker})"
        },
    )
    return (
        numbered.filter(f"{row_num_col} = 1")
        .join(representatives.toDF(key_col), key_col, "semi")
        .drop(key_col, row_num_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_bytes: int, tile_size: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` bits would,
    regardless of ``cell_bytes`` (the number of bytes in a cell key) and ``tile_size``.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            "max_distance must be 0 to 7, or fingerprints need not share any byte"
        )
    cell_bytes = min(cell_bytes, _BYTES - max_distance - 1)
    cell_specs = [
        struct_of(
            mask=f"{sum(0xFF << 8 * position for position in key_positions)}L",
            first_open=max(key_positions, default=-1) + 1,
        )
        for key_positions in combinations(range(max_distance + cell_bytes), cell_bytes)
    ]
    exploded = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(cell_specs)}))"
    )
    cells = with_columns(exploded, cell="xxhash64(mask, fingerprint & mask)")
    part_counts = cells.groupBy("cell").agg(
        *aliased_columns(parts=f"ceil(count(*) / {tile_size // 2})")
    )
    cells = cells.join(
        materialize(part_counts.filter("parts > 2"), "crowded"), "cell", "left"
    )

    # Each tile combines two parts of a cell, so every pair of its fingerprints shares a tile.
    salted = with_columns(cells, part="pmod(xxhash64(fingerprint), parts)")
    replicated = with_columns(
        salted, other="explode_outer(array_remove(sequence(0, parts - 1), part))"
    )
    tile_key = "xxhash64(cell, least(part, other), greatest(part, other))"
    tiles = replicated.select(
        *aliased_columns(tile=tile_key), "first_open", "fingerprint"
    )
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = tiles.repartition(n_partitions, "tile").sortWithinPartitions("tile")
    min_matches = _BYTES - max_distance - cell_bytes

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            yield _build_spanning_forest(batch, min_matches, max_distance)

    return tiles.mapInArrow(build_edges, "a bigint, b bigint")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = map_text_blocks(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )
    return docs.select(
        *aliased_columns(document=DOCUMENT_KEY), fingerprint.alias("fingerprint")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    line, space_offsets = join_with_spaces(words.strings())
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    starts = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, words.offsets[text_idx + 1])
    shingles = map(
        line.__getitem__,
        map(slice, (space_offsets[starts] + 1).data, space_offsets[ends].data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    bit_counts = [
        np.bincount(text_idx << 8 | byte, minlength=len(texts) << 8).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, _BYTES).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each ``fingerprint`` to its ``earliest`` document and group representative, ``leader``."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        *aliased_columns(earliest="min(document)")
    )
    distinct, count = materialize_with_count(distinct)
    cell_bytes = next(
        n for n in range(1, _BYTES) if count <= _POSTING_LENGTH * 256 ** (n + 1)
    )
    labels = single_graph_components(
        link_fingerprints(distinct, max_distance, cell_bytes)
    )
    labeled = materialize(
        distinct.join(labels.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = materialize(
        labeled.groupBy("component").agg(*aliased_columns(leader="min(earliest)"))
    )
    assignments = labeled.join(representatives, "component").select(
        "fingerprint", "leader"
    )
    return with_columns(
        distinct.join(assignments, "fingerprint", "left"),
        leader="coalesce(leader, earliest)",
    )


def _build_spanning_forest(
    batch: pa.RecordBatch, min_matches: int, max_distance: int
) -> pa.RecordBatch:
    fingerprints = batch["fingerprint"].to_numpy()
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for a, b in _find_candidate_pairs(batch, min_matches):
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        roots = arrays.union_components(
            roots, node_ids[a[is_match]], node_ids[b[is_match]]
        )
    is_child = roots != np.arange(len(distinct))
    return pa.record_batch({"a": distinct[is_child], "b": distinct[roots[is_child]]})


def _find_candidate_pairs(
    batch: pa.RecordBatch, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same tile that share at least ``min_matches`` indexed bytes."""
    tile_idx = arrays.parent_indices(arrays.run_offsets(batch["tile"].to_numpy()))
    first_indexed = batch["first_open"].to_numpy()
    entry_offsets = arrays.sizes_to_offsets(_BYTES - first_indexed)
    row_idx = arrays.parent_indices(entry_offsets)
    position = arrays.concat_ranges(first_indexed, _BYTES - first_indexed)
    byte = (batch["fingerprint"].to_numpy()[row_idx] >> 8 * position) & 0xFF
    terms = (tile_idx[row_idx] * _BYTES + position) << 8 | byte

    order = np.argsort(terms, kind="stable")
    postings = row_idx[order]
    list_offsets = arrays.run_offsets(terms[order])
    posting_idx = np.argsort(order)
    n_following = (
        np.repeat(list_offsets[1:], np.diff(list_offsets))[posting_idx]
        - posting_idx
        - 1
    )
    for chunk in arrays.slice_by_weight(
        np.diff(arrays.sizes_to_offsets(n_following)[entry_offsets]),
        _BIT_COUNT_BATCH_SIZE,
    ):
        entry_slice = slice(entry_offsets[chunk.start], entry_offsets[chunk.stop])
        matching_rows = postings[
            arrays.concat_ranges(posting_idx[entry_slice] + 1, n_following[entry_slice])
        ]
        pairs = (
            np.repeat(row_idx[entry_slice] << 32, n_following[entry_slice])
            | matching_rows
        )
        pairs, match_counts = np.unique(pairs, return_counts=True)
        yield np.divmod(pairs[match_counts >= min_matches], 1 << 32)
