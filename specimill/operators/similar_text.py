"""Fuzzy join of strings within a small edit distance, with no false negatives.

Each known string is split into ``max_distance + 2`` segments, so at least two remain intact in any
match. Every pair of its segments forms a blocking key, and each query string generates keys for the
pairs it could contain. Only strings that share a blocking key are compared.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns
from specimill.runtime.sizing import repartition_evenly


def find_similar_texts(
    queries: DataFrame, known: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(wanted, known, distance)`` Levenshtein matches of two single-column DataFrames."""
    num_segments = max_distance + 2
    index_alignments = {
        (first, second, 0, 0, 0)
        for first, second in combinations(range(num_segments), 2)
    }
    candidates = _generate_blocking_keys(
        queries.toDF("wanted"),
        _enumerate_segment_alignments(max_distance),
        num_segments,
    ).join(
        _generate_blocking_keys(known.toDF("known"), index_alignments, num_segments),
        "key",
    )
    distance = f"levenshtein(wanted, known, {max_distance}) AS distance"
    return (
        candidates.selectExpr("wanted", "known", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _enumerate_segment_alignments(max_distance: int) -> set[tuple[int, ...]]:
    """Return every pair of intact segments with their possible shifts and the net length change."""
    segments = range(max_distance + 2)
    alignments = set()
    for intact in combinations(segments, 2):
        edits = [
            (segment, delta)
            for segment in segments
            if segment not in intact
            for delta in (-1, 0, 1)
        ]
        for edit_sequence in product(edits, repeat=max_distance):
            shifts = [
                sum(delta for segment, delta in edit_sequence if segment < end)
                for end in (*intact, len(segments))
            ]
            alignments.add((*intact, *shifts))
    return alignments


def _generate_blocking_keys(
    texts: DataFrame, alignments: set[tuple[int, ...]], num_segments: int
) -> DataFrame:
    (text_col,) = texts.columns
    alignment_structs = ", ".join(
        f"struct{alignment}" for alignment in sorted(alignments)
    )
    inline_expr = (
        f"inline(array({alignment_structs})) AS (a, b, a_shift, b_shift, growth)"
    )
    df = repartition_evenly(texts.distinct()).selectExpr(text_col, inline_expr)
    df = with_columns(df, size=f"length({text_col}) - growth")

    def segment_sql(index_col: str) -> str:
        start = f"({index_col} * size DIV {num_segments})"
        end = f"(({index_col} + 1) * size DIV {num_segments})"
        return f"substr({text_col}, int({start} + {index_col}_shift + 1), int({end} - {start}))"

    return df.selectExpr(
        text_col, f"xxhash64(size, a, b, {segment_sql('a')}, {segment_sql('b')}) AS key"
    )
