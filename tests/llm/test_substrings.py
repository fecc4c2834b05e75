import random

import numpy as np
import pytest

from specimill.llm import parcels, queries, substrings
from specimill.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus_df,
    generate_text,
    sha256,
    split_words,
    write_corpus,
)


def brute_force_deduplicate_substrings(rows, width):
    def extract_windows(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    def get_rank(doc_id):
        return float("inf") if doc_id is None else doc_id

    min_rank_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: get_rank(row[0])):
        for window in extract_windows(text):
            min_rank_by_window.setdefault(window, get_rank(doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, window in enumerate(extract_windows(text))
            if min_rank_by_window[window] < get_rank(doc_id)
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def collect_results(df):
    return to_multiset(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in df.collect()
    )


@pytest.mark.parametrize(
    ("width", "letters"), [(13, "ab"), (5, "abcdé"), (1, "abcdefgh")]
)
def test_removes_overlapping_duplicates_across_shards_and_automata(
    spark, width, letters
):
    rng = random.Random(width)
    rows = [
        (rng.randint(0, 150), " ".join(rng.choices(letters, k=rng.randint(0, 60))))
        for _ in range(200)
    ]
    cleaned_df = remove_repeated_passages(
        create_corpus_df(spark, rows), width, shard_bytes=900
    )
    assert collect_results(cleaned_df) == to_multiset(
        brute_force_deduplicate_substrings(rows, width)
    )


def test_handles_edge_case_rows_long_duplicates_and_hot_passage(spark):
    hot_passage = generate_text(1, 60)
    long_words = " ".join(letter * 300_000 for letter in "abcdefghijklm")
    rows = [
        (n, f"{generate_text(n, n % 9)} {hot_passage}\n{generate_text(-n, n % 4)}")
        for n in range(2, 120)
    ]
    rows += [
        (200, long_words),
        (201, long_words),
        (202, long_words[:-1]),
        (203, "la " * 900),
    ]
    rows += [(204, "la " * 13), (205, generate_text(9008, 100_000)), *EDGE_CASE_ROWS]
    assert collect_results(
        remove_repeated_passages(create_corpus_df(spark, rows))
    ) == to_multiset(brute_force_deduplicate_substrings(rows, 13))


def test_preserves_whitespace_and_reports_removed_ranges(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc y\na b c"), (3, "a b"), (4, "c A b c")]
    cleaned_df = remove_repeated_passages(create_corpus_df(spark, rows), window_words=3)
    assert to_multiset(cleaned_df.select("doc_id", "text", "removed")) == to_multiset(
        [
            (1, "a b c", []),
            (2, " x\n\ny\n", [(1, 4), (5, 8)]),
            (3, "a b", []),
            (4, "c A b c", []),
        ]
    )


def test_texts_are_shuffled_once(spark, corpus_dir, capsys):
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    cleaned_df.collect()
    cleaned_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1
    assert final_plan.count("ReusedExchange [shard#") == 3


def test_query_returns_hash_of_retained_words(spark, tmp_path, sample_texts):
    rows = [*sample_texts, *EDGE_CASE_ROWS]
    expected = [
        (*counts, sha256(" ".join(retained_words)))
        for *counts, retained_words in brute_force_deduplicate_substrings(rows, 13)
    ]
    assert to_multiset(
        queries.substring_dedup(spark, write_corpus(tmp_path, rows))
    ) == to_multiset(expected)


def test_passage_shared_by_all_shards_is_extracted_once_even_when_relayed(
    spark, tmp_path, monkeypatch
):
    log_path = str(tmp_path / "log")
    original_extract = substrings._quote_passages

    def extract_and_log_size(shard, passage_ids):
        passages = original_extract(shard, passage_ids)
        with open(log_path, "a") as log_file:
            print(sum(map(len, passages["passage"].to_pylist())), file=log_file)
        return passages

    monkeypatch.setattr(substrings, "_quote_passages", extract_and_log_size)
    monkeypatch.setattr(parcels, "MOST_DIRECT", 4)
    shared_passage = generate_text(0, 1000)
    rows = [(n, f"start{n} {shared_passage} end{n}") for n in range(1, 120)]
    cleaned_df = remove_repeated_passages(
        create_corpus_df(spark, rows), shard_bytes=16_000
    )
    assert collect_results(cleaned_df) == to_multiset(
        brute_force_deduplicate_substrings(rows, 13)
    )
    assert sum(map(int, (tmp_path / "log").read_text().split())) < 1.1 * len(
        shared_passage.encode()
    )


@pytest.mark.parametrize("n_shards", [100, 250_000, 25_000_000])
def test_shuffle_fan_out_per_shard_is_bounded(n_shards):
    target_shards = np.random.default_rng(1).integers(n_shards, size=200_000)
    batches = parcels.Post.between(n_shards).pack(
        target_shards, 0, target_shards.astype("u4")
    )
    assert len(batches) <= max(100, n_shards**0.5)
