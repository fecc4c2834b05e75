"""Detect benchmark contamination in a corpus using approximate string matching.

See ``qgrams`` for the definition of a leak and the q-gram filtering and banded alignment used to
find one. A small benchmark is sent to the executors as a single index, which avoids shuffling the
corpus. For a larger one, benchmark q-grams are joined with the document q-grams that pass a bit
filter and counted per band. Each document is then aligned only with items that meet their
q-gram count threshold.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.llm import arrays
from specimill.llm.corpus import (
    DOCUMENT_KEY,
    TEXT,
    with_lookup_columns,
    split_into_blocks,
    map_text_blocks,
    unique_column_name,
)
from specimill.llm.qgrams import (
    MATCHES_TYPE,
    ItemIndex,
    MatchConfig,
    deduplicate_by_context,
)
from specimill.llm.texts import NormalizedCodePoints
from specimill.runtime.settings import BROADCAST_BYTES
from specimill.runtime.tasks import map_values
from specimill.runtime.workspace import materialize, materialize_with_metrics, scratch

_ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
_QGRAMS_SCHEMA = "gram bigint, item bigint, size bigint, place bigint, needed bigint"

# Target filter bits per q-gram, subject to the broadcast limit, and the size in bytes of each
# 64-bit filter word while it is transferred to the tasks.
_FILTER_BITS = 32
_FILTER_WORD_BYTES = 32


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    passages_per_block: int = 30_000,
    column: str = "leaks",
    mentions_column: str = "mentions",
) -> DataFrame:
    """Add a ``leaks`` column with the spans that match passages of ``benchmark(item_id, text)``.

    Only the best match per passage and text is kept, with ties going to the first. Overlapping
    matches for the same item are merged into one leak. Each leak has ``start`` and exclusive
    ``end`` code point offsets, the ``item_id`` and the ``edits`` of its closest passage. Leaks are
    sorted by those fields. Null and blank items are ignored, and items are deduplicated.

    Also adds ``mentions``: the ``start``, ``end`` and ``item_id`` of each short item's first match.

    Each index holds at most about ``passages_per_block`` passages' worth of text. The corpus is
    scanned once if the benchmark fits in one index, and otherwise three times regardless of size.
    """
    with scratch(docs.sparkSession) as persist:
        items = with_columns(
            _items(benchmark).filter("text != ''"), item="monotonically_increasing_id()"
        )
        items, metrics = materialize_with_metrics(
            items, chars="coalesce(sum(length(text)), 0)"
        )
        n_blocks = math.ceil(
            metrics["chars"] / (passages_per_block * matching.passage_chars)
        )
        if n_blocks <= 1:
            columns = [
                array.combine_chunks()
                for array in items.select(_ITEMS_SCHEMA.names).toArrow()
            ]
            index = ItemIndex(pa.record_batch(columns, _ITEMS_SCHEMA.names), matching)
            annotated = docs.withColumn(
                column, map_text_blocks(index.search, MATCHES_TYPE)
            )
        else:
            matches = persist(_search_by_join(docs, items, matching, n_blocks), "leaks")
            annotated = with_lookup_columns(
                docs, matches, **{column: "coalesce({found}, array())"}
            )

    def build_matches_expr(condition: str, *extra_fields: str) -> str:
        struct_fields = ", ".join(
            f"_m.{field}" for field in ("start", "end", "item_id", *extra_fields)
        )
        filtered = f"transform(filter({column}, _m -> {condition}), _m -> struct({struct_fields}))"
        return f"sort_array(array_distinct({filtered}))"

    output_exprs = {
        column: build_matches_expr("_m.is_leak", "edits"),
        mentions_column: build_matches_expr("NOT _m.is_leak"),
    }
    return with_columns(annotated, **output_exprs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leak, unchanged. Mentions are ignored."""
    leaks_column, mentions_column = (
        unique_column_name(docs.columns, name) for name in ("leaks", "mentions")
    )
    annotated = find_leaks(
        docs, benchmark, matching, column=leaks_column, mentions_column=mentions_column
    )
    return annotated.filter(f"size({leaks_column}) = 0").drop(
        leaks_column, mentions_column
    )


def _items(benchmark: DataFrame) -> DataFrame:
    """Return the distinct ``(item_id, text)`` rows after normalizing whitespace."""
    text = rf"trim(regexp_replace({TEXT}, r'[ \t-\r]+', ' '))"
    return benchmark.select(
        *aliased_columns(item_id="bigint(item_id)", text=text)
    ).distinct()


def _search_by_join(
    docs: DataFrame, items: DataFrame, matching: MatchConfig, n_blocks: int
) -> DataFrame:
    """Return the matches for each ``document``, omitting documents without any."""

    def align(rows: Iterator[dict]) -> Iterator[list]:
        for row in rows:
            index = ItemIndex(
                pa.RecordBatch.from_pylist(row["items"], _ITEMS_SCHEMA), matching
            )
            yield index.search(pa.array([row["text"]]))[0].as_py()

    texts = docs.select(*aliased_columns(document=DOCUMENT_KEY, text=TEXT))
    candidates = materialize(
        _find_candidate_pairs(texts, items, matching), "suspects"
    ).join(items, "item")
    by_block = candidates.groupBy(
        "document", *aliased_columns(block=f"pmod(xxhash64(item), {n_blocks})")
    )
    candidate_items = materialize(
        by_block.agg(*aliased_columns(items="collect_list(struct(item_id, text))"))
    )
    candidate_docs = texts.join(
        candidate_items.select("document"), "document", "semi"
    ).dropDuplicates(["document"])
    aligned = map_values("struct(text, items)", align, MATCHES_TYPE).alias("found")
    matches = (
        candidate_docs.join(candidate_items, "document")
        .select("document", aligned)
        .filter("size(found) > 0")
    )
    return matches.groupBy("document").agg(
        *aliased_columns(found="flatten(collect_list(found))")
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the ``(document, item)`` pairs that share enough q-grams within one band."""
    item_qgrams, metrics = materialize_with_metrics(
        items.mapInArrow(
            partial(_extract_item_qgrams, matching=matching), _QGRAMS_SCHEMA
        ),
        count="count(*)",
        sizes="collect_set(size)",
    )
    bit_filter = _build_bit_filter(item_qgrams, metrics["count"])
    key_type = dict(texts.dtypes)["document"]
    text_qgrams = texts.mapInArrow(
        partial(
            _extract_text_qgrams,
            sizes=metrics["sizes"],
            bits=bit_filter,
            matching=matching,
        ),
        f"document {key_type}, gram bigint, at bigint",
    )
    band = f"floor((at - place) / {matching.step})"
    banded = with_columns(
        text_qgrams.join(item_qgrams, "gram"),
        band=f"explode(array({band}, {band} - 1))",
    )
    band_counts = banded.groupBy("document", "item", "size", "needed", "band").count()
    return band_counts.filter("count >= needed").select("document", "item").distinct()


def _extract_item_qgrams(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in map(batch.__getitem__, split_into_blocks(batch["text"])):
            for size, hashes, row_idx, positions, thresholds in ItemIndex(
                block, matching
            ).grams():
                columns = {
                    "gram": hashes.view(np.int64),
                    "item": block["item"].take(row_idx),
                    "size": np.full(len(row_idx), size),
                    "place": positions.astype(np.int64),
                    "needed": thresholds.astype(np.int64),
                }
                yield pa.record_batch(columns)


def _build_bit_filter(qgrams: DataFrame, n_qgrams: int) -> np.ndarray:
    """Build a bitset of q-gram hash prefixes, stored in a power-of-two number of 64-bit words."""
    max_words = BROADCAST_BYTES.of(qgrams.sparkSession) // _FILTER_WORD_BYTES
    index_bits = max(1, min(max_words, n_qgrams * _FILTER_BITS // 64).bit_length() - 1)
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned(gram, {58 - index_bits}) & 63))"
    by_word = qgrams.groupBy(
        *aliased_columns(word=f"shiftrightunsigned(gram, {64 - index_bits})")
    )
    nonzero_words = by_word.agg(*aliased_columns(bits=f"bit_or({bit_mask})")).toArrow()
    words = np.zeros(1 << index_bits, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _extract_text_qgrams(
    batches: Iterator[pa.RecordBatch],
    sizes: list[int],
    bits: np.ndarray,
    matching: MatchConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield the q-grams that pass the bit filter, with their offsets in each ``document``."""
    shift = 59 - len(bits).bit_length()
    for batch in batches:
        for block in map(batch.__getitem__, split_into_blocks(batch["text"])):
            text = NormalizedCodePoints(block["text"], margin=matching.reach)
            for size in sizes:
                positions = arrays.concat_ranges(
                    text.starts, np.maximum(text.sizes - size + 1, 0)
                )
                hashes = arrays.rolling_hashes(text.codes, size)
                prefixes = (hashes[positions] >> shift).view(np.int64)
                positions = positions[bits[prefixes >> 6] >> (prefixes & 63) & 1 == 1]
                positions = positions[
                    deduplicate_by_context(text, positions, matching.reach)
                ]
                row_idx = np.searchsorted(text.offsets, positions, "right") - 1
                columns = {
                    "gram": hashes[positions].view(np.int64),
                    "at": positions - text.starts[row_idx],
                }
                yield pa.record_batch(
                    {"document": block["document"].take(row_idx)} | columns
                )
