"""Exact and fuzzy line deduplication in Spark SQL, keeping the first occurrence.

Two lines are within one edit if they are equal after deleting at most one character from each at
the same position; ``k`` edits need ``k`` such deletions (Bocek, Hunt and Stiller's FastSS, 2007).
Each deletion variant is hashed together with its positions. Lines sharing a key are all within the
edit threshold of each other, so each is joined only to the earliest, avoiding an all-pairs join.

A line has two variants per character, far too many to shuffle for a whole corpus. However, variants
can match only if the context *around* the deletion does. The deletion is therefore narrowed first
to half of the line and then to a short block, pruning segments whose context no other line shares.
Pruning loses no matches, and variants are generated only for the remaining blocks.
"""

from pyspark.sql import DataFrame

from specimill.functions.sql import pushdown_barrier, with_columns, let, aliased_columns
from specimill.llm.corpus import DOCUMENT_KEY, with_lookup_columns, unique_column_name
from specimill.runtime.workspace import materialize, scratch

_LINES = r"split(text, '\n')"
_HAS_WORD = r"RLIKE r'[^ \t-\r]'"
# Lines are identified by a 128-bit hash, so accidental collisions are negligible in any corpus.
_DIGEST = {"digest": "xxhash64(line)", "more_digest": "xxhash64(1, line)"}

_RETAINED_LINES = (
    "transform(array_except(sequence(0, size(_lines) - 1), {found}), _n -> _lines[_n])"
)
_RETAINED_TEXT = let("_lines", _LINES, rf"array_join({_RETAINED_LINES}, '\n')")
_DEDUPLICATED_TEXT = f"if({{found}} IS NULL, text, {_RETAINED_TEXT})"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of an earlier input line.

    Lines are split on line feeds and ordered by document, then position. Two lines match within
    ``max_edits`` insertions, deletions and substitutions if the longer has at least ``min_chars``
    characters. Shorter pairs must match exactly, since one edit can change their meaning. Blank
    lines are always kept. Each additional edit multiplies the cost by about twice the line length.

    Adds ``n_lines`` and ``removed_lines``, the zero-based indices of the removed lines. A text with
    every line removed becomes empty, and a null text stays null with zero lines.
    """
    newline_count = r"octet_length(text) - octet_length(replace(text, '\n'))"
    return with_lookup_columns(
        docs,
        _find_duplicate_lines(docs, max_edits, min_chars),
        text=_DEDUPLICATED_TEXT,
        n_lines=f"coalesce({newline_count} + 1, 0)",
        removed_lines="coalesce({found}, array())",
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that become blank."""
    unchanged_column = unique_column_name(docs.columns, "untouched")
    columns = {"text": _DEDUPLICATED_TEXT, unchanged_column: "{found} IS NULL"}
    cleaned = with_lookup_columns(
        docs, _find_duplicate_lines(docs, max_edits, min_chars), **columns
    )
    cleaned = with_columns(cleaned, text=pushdown_barrier("text"))
    return cleaned.filter(f"{unchanged_column} OR text {_HAS_WORD}").drop(
        unchanged_column
    )


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the line ``numbers`` to remove for each ``document`` with duplicate lines."""
    with scratch(docs.sparkSession) as persist_result:
        texts = docs.select(*aliased_columns(document=DOCUMENT_KEY), "text")
        lines = texts.selectExpr("document", f"posexplode({_LINES}) AS (number, line)")
        lines = lines.filter(f"line {_HAS_WORD}")
        lines = with_columns(lines, place="struct(document, number)", **_DIGEST)

        line_hashes = materialize(lines.select("place", *_DIGEST), "lines")
        distinct = line_hashes.groupBy(*_DIGEST).agg(
            *aliased_columns(earliest="min(place)", copies="count(*)")
        )
        distinct = materialize(distinct, "distinct-lines")
        exact_matches = line_hashes.join(distinct.filter("copies > 1"), list(_DIGEST))
        duplicates = exact_matches.filter("place > earliest").select("place")
        if max_edits:
            long_lines = lines.filter(f"length(line) >= {min_chars - max_edits}")
            candidates = distinct.join(
                _find_half_match_candidates(long_lines, max_edits), "digest", "semi"
            )
            candidates = materialize(
                _lookup_lines(texts, candidates.select("earliest.*")), "suspects"
            )
            duplicates = duplicates.union(
                _find_near_duplicate_lines(candidates, max_edits, min_chars)
            )

        line_numbers = aliased_columns(numbers="sort_array(collect_set(number))")
        return persist_result(
            duplicates.select("place.*").groupBy("document").agg(*line_numbers),
            "removed-lines",
        )


def _generate_deletion_segments(lines: DataFrame, max_edits: int) -> DataFrame:
    """Enumerate the variants for all but the last deletion, with both lengths of that deletion.

    Each segment has the text in which the last deletion will fall (``piece``), the deletion length
    of 0 or 1 (``takes``), the remaining length (``size``), and a hash of the rest (``context``).
    """

    def explode_deletion_lengths(df: DataFrame) -> DataFrame:
        df = with_columns(
            with_columns(df, size="length(piece)"), takes="explode(array(0, 1))"
        )
        return with_columns(df, size="size - takes").filter("size >= 0")

    df = explode_deletion_lengths(with_columns(lines, piece="line", context="0L"))
    for _ in range(max_edits - 1):
        df = with_columns(df, at="explode(sequence(0, size))")
        variant = "left(piece, at) || substr(piece, at + takes + 1)"
        df = explode_deletion_lengths(
            with_columns(df, piece=variant, context="xxhash64(context, at)")
        )
    return df


def _split_segments(segments: DataFrame, n_parts_expr: str) -> DataFrame:
    """Narrow the last deletion to each part of a segment, hashing the rest into its context."""
    df = with_columns(
        with_columns(segments, parts=n_parts_expr),
        part="explode(sequence(0L, parts - 1))",
    )
    df = with_columns(
        df, low="int(part * size div parts)", high="int((part + 1) * size div parts)"
    )
    return with_columns(
        df,
        context="xxhash64(context, size, part, left(piece, low), substr(piece, high + takes + 1))",
        piece="substr(piece, low + 1, high - low + takes)",
        size="high - low",
    )


def _filter_shared_contexts(segments: DataFrame) -> DataFrame:
    """Keep segments whose context also occurs in a different line."""
    segments = materialize(segments, "stretches")
    contexts = segments.groupBy("context").agg(
        *aliased_columns(shared="min(digest) < max(digest)")
    )
    shared_contexts = materialize(
        contexts.filter("shared").select("context"), "contexts"
    )
    return segments.join(shared_contexts, "context", "semi")


def _find_half_match_candidates(lines: DataFrame, max_edits: int) -> DataFrame:
    halves = _split_segments(
        _generate_deletion_segments(lines.select("digest", "line"), max_edits), "2"
    )
    # Spark cannot split skewed partitions on this side of a semi-join, so deduplicate hot keys.
    return (
        _filter_shared_contexts(halves.select("context", "digest"))
        .select("digest")
        .distinct()
    )


def _lookup_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``(place, line)`` for each ``(document, number)`` in ``positions``."""
    line_numbers = positions.groupBy("document").agg(
        *aliased_columns(numbers="collect_list(number)")
    )
    lookup_expr = let(
        "lines",
        _LINES,
        "transform(numbers, n -> struct(n AS number, lines[n] AS line))",
    )
    df = texts.join(materialize(line_numbers), "document").selectExpr(
        "document", f"inline({lookup_expr})"
    )
    return df.selectExpr("struct(document, number) AS place", "line").dropDuplicates(
        ["place"]
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the positions of distinct lines within ``max_edits`` of an earlier line."""
    hashed_lines = with_columns(
        lines, digest=_DIGEST["digest"], long=f"length(line) >= {min_chars}"
    )
    blocks = _split_segments(
        _generate_deletion_segments(hashed_lines, max_edits), "1 + int(2 * cbrt(size))"
    )
    blocks = _filter_shared_contexts(
        blocks.select("context", "digest", "place", "long", "piece", "takes", "size")
    )
    key_expr = "xxhash64(context, at, left(piece, at), substr(piece, at + takes + 1))"
    variants = with_columns(blocks, at="explode(sequence(0, size))")
    variants = materialize(
        variants.select("place", "long", *aliased_columns(key=key_expr)), "variants"
    )

    earliest_aggs = aliased_columns(
        earliest="min(place)", earliest_long="min(place) FILTER (WHERE long)"
    )
    key_stats = variants.groupBy("key").agg(
        *earliest_aggs, *aliased_columns(lines="count(*)")
    )
    matches = variants.join(materialize(key_stats.filter("lines > 1"), "keys"), "key")
    # A short line can only be a near duplicate of a long one, even if a short match came earlier.
    matches = with_columns(matches, earliest="if(long, earliest, earliest_long)")
    pairs = matches.filter("place > earliest").select("place", "earliest").distinct()
    pairs = pairs.join(lines, "place").join(
        lines.toDF("earliest", "earlier_line"), "earliest"
    )
    return pairs.filter(
        f"{_edit_distance('line', 'earlier_line')} <= {max_edits}"
    ).select("place")


def _edit_distance(a: str, b: str) -> str:
    """Build Levenshtein SQL that avoids quadratic time on the common prefix and suffix."""

    def common_affix_length(side: str, max_length: str) -> str:
        next_length = "n + shiftleft(1, bit)"
        is_match = f"{next_length} <= most AND {side}({a}, {next_length}) = {side}({b}, {next_length})"
        bits = "sequence(int(log2(most + 1)), 0, -1)"
        return let(
            "most",
            max_length,
            f"aggregate({bits}, 0, (n, bit) -> if({is_match}, {next_length}, n))",
        )

    min_length = f"least(length({a}), length({b}))"
    trimmed_args = ", ".join(
        map("substr({0}, head + 1, length({0}) - head - tail)".format, (a, b))
    )
    distance = let(
        "tail",
        common_affix_length("right", f"{min_length} - head"),
        f"levenshtein({trimmed_args})",
    )
    return let("head", common_affix_length("left", min_length), distance)
