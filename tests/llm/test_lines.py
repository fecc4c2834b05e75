import os
import random

import pytest

from specimill.llm import queries
from specimill.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in [(1, 1), (1, 0), (0, 1)]
    )


def brute_force_deduplicate_lines(rows, max_edits, min_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(lines):
            if not split_words(line):
                continue
            candidates = [
                seen_line
                for seen_line in seen
                if max(len(seen_line), len(line)) >= min_chars
            ]
            if line in seen or any(
                is_within_edit_distance(line, candidate, max_edits)
                for candidate in candidates
            ):
                removed_indices.append(index)
            seen.add(line)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        yield doc_id, cleaned_text, len(lines), removed_indices


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 20), (1, 20), (1, 1), (2, 6)])
def test_fuzzy_line_dedup_matches_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    originals = [generate_text(n, 1 + n % 7) for n in range(60)] + [
        "a" * 21,
        "ab" * 11,
        "",
        " ",
    ]

    def generate_line():
        return apply_random_edits(rng.choice(originals), rng.randint(0, 3), rng, "ab𝄞")

    rows = [
        (n, "\n".join(generate_line() for _ in range(n % 6)))
        for n in rng.sample(range(999), 150)
    ]
    cleaned_df = remove_repeated_lines(
        create_corpus_df(spark, rows), max_edits, min_chars
    )
    assert to_multiset(cleaned_df) == to_multiset(
        brute_force_deduplicate_lines(rows, max_edits, min_chars)
    )


def test_min_chars_applies_only_to_longer_line_of_pair(spark):
    prefix = "abcdefghijklmnopqr"
    lines = [prefix + "s", prefix + "t", prefix + "su", prefix + "u", prefix + "v"]
    cleaned_df = remove_repeated_lines(
        create_corpus_df(spark, [(1, "\n".join(lines))]), min_chars=20
    )
    assert cleaned_df.first().removed_lines == [2, 3]


def test_drops_near_duplicate_phrases_but_keeps_similar_single_words(spark):
    docs = create_corpus_df(
        spark, [(1, "Bade kilo.\nIt."), (2, "Bade, kilo.\nSt.\nBade kilo")]
    )
    assert to_multiset(drop_repeated_lines(docs)) == to_multiset(
        [(1, "Bade kilo.\nIt."), (2, "St.")]
    )


def test_query_matches_brute_force(spark, corpus_dir, sample_texts):
    cleaned_df = queries.line_dedup(spark, corpus_dir)
    actual_df = cleaned_df.select("doc_id", "text", "n_lines", "removed_lines")
    assert to_multiset(actual_df) == to_multiset(
        brute_force_deduplicate_lines(sample_texts, 1, 10)
    )


def test_handles_edge_case_rows_and_very_long_near_duplicates(spark):
    long_text = generate_text(1, 30_000)
    unchanged_rows = [
        (1, long_text),
        (3, long_text[:900] + "XY" + long_text[902:]),
        (5, "y" + "z" * 49_998 + "y"),
    ]
    rows = [
        *unchanged_rows,
        (2, long_text[:70_000] + long_text[70_001:] + "\n\nnew"),
        (4, long_text + "\n "),
        *EDGE_CASE_ROWS,
    ]
    null_id_duplicate = (None, generate_text(9004, 40))
    expected = [
        *unchanged_rows,
        (2, "\nnew"),
        *(row for row in EDGE_CASE_ROWS if row != null_id_duplicate),
    ]
    assert to_multiset(
        drop_repeated_lines(create_corpus_df(spark, rows))
    ) == to_multiset(expected)
