import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from specimill.llm import arrays, queries, toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus_df,
    generate_text,
    split_words,
    write_corpus,
)

# Insults made up for the test: one stem with different suffixes.
INSULTS = [f"grozzwick{suffix}" for suffix in ("er", "ish", "ly", "ed")]
ROWS = [
    (n, generate_text(n, 40) + f" {INSULTS[n % 4]}" * (n % 7 == 0)) for n in range(400)
]
LABELS = [(n, int(n % 7 == 0)) for n in range(400)]


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, toxic int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_on_sample_tables(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (scores.held_out == scores.doc_id.map(is_held_out)).all()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )

    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    toxic = held_out[held_out.toxic == 1]
    clean = held_out[held_out.toxic == 0]
    assert np.mean(toxic.score.to_numpy()[:, None] > clean.score.to_numpy()) > 0.97
    assert toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.01


@pytest.mark.parametrize("max_fit_values", [2_000_000, 1500])
def test_detects_unseen_word_forms_even_at_end_of_long_text(spark, max_fit_values):
    edge_case_labels = [
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9004, None),
        (9005, 7),
        (0, 1),
        (77777, 1),
    ]
    labels = create_labels_df(spark, LABELS + edge_case_labels)
    model = toxicity.train(
        create_corpus_df(spark, ROWS + EDGE_CASE_ROWS),
        labels,
        max_fit_values=max_fit_values,
    )
    clean_rows = [(3, generate_text(3, 30_000)), *EDGE_CASE_ROWS]
    rows = [
        (1, "You GROZZWICKING fool"),
        (2, generate_text(2, 30_000) + " grozzwicks!"),
        *clean_rows,
    ]
    assert to_multiset(model.drop_toxic(create_corpus_df(spark, rows))) == to_multiset(
        clean_rows
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(flip_held_out: bool):
        data_dir = tmp_path_factory.mktemp("labels")
        rows = [
            {"doc_id": n, "toxic": toxic ^ (flip_held_out and is_held_out(n))}
            for n, toxic in LABELS
        ]
        pq.write_table(pa.Table.from_pylist(rows), data_dir / "labels.parquet")
        return to_multiset(queries.toxicity_scores(spark, write_corpus(data_dir, ROWS)))

    assert compute_scores(flip_held_out=False) == compute_scores(flip_held_out=True)


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(50)]])
def test_model_trained_without_toxic_examples_keeps_all_rows(spark, labels):
    docs = create_corpus_df(spark, ROWS)
    assert toxicity.train(docs, create_labels_df(spark, labels)).drop_toxic(
        docs
    ).count() == len(ROWS)


def reference_features(text: str | None) -> dict[str, float]:
    words = [f" {word.lower()} " for word in split_words(text)]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in range(3, 9)
        for i in range(len(word) - n + 1)
    )
    return {ngram: 1 + math.log(count) for ngram, count in counts.items()}


def reference_feature_ratios(examples: list[tuple[str, int]]) -> dict[str, float]:
    class_sums = Counter(), Counter()
    for text, toxic in examples:
        class_sums[toxic].update(
            {
                ngram: round(value, 3)
                for ngram, value in reference_features(text).items()
            }
        )
    class_shares = [
        sums.total() / (class_sums[0].total() + class_sums[1].total())
        for sums in class_sums
    ]
    ratios = {}
    for ngram in class_sums[0] | class_sums[1]:
        observed = [sums[ngram] for sums in class_sums]
        g_statistic = sum(
            2 * n * math.log(n / share / sum(observed))
            for n, share in zip(observed, class_shares)
            if n
        )
        log_ratio = math.log(
            (observed[1] / class_shares[1] + 1) / (observed[0] / class_shares[0] + 1)
        )
        if abs(log_ratio) >= 1 and g_statistic >= 15:
            ratios[ngram] = log_ratio
    return ratios


def test_ngrams_ratios_and_scores_match_reference_implementation(spark):
    def hash_ngram(ngram: str) -> int:
        code_points = np.array(list(map(ord, ngram)), np.uint32)
        return int(arrays.rolling_hashes(code_points, len(ngram))[0]) >> 24

    docs = create_corpus_df(spark, ROWS).selectExpr("*", "1 AS toxic")
    model = toxicity.train(docs, create_labels_df(spark, LABELS))
    ratios = reference_feature_ratios(
        [(text, toxic) for (_, text), (_, toxic) in zip(ROWS, LABELS)]
    )
    expected = {hash_ngram(ngram): ratio for ngram, ratio in ratios.items()}
    assert dict(zip(model.ngrams.tolist(), model.ratios)) == pytest.approx(expected)

    weights = dict(zip(model.ngrams.tolist(), model.weights))
    eval_docs = create_corpus_df(
        spark, [*ROWS[:50], (0, "GROZZWICK é " * 3), (0, None)]
    )
    for row in model.score(eval_docs).collect():
        features = {
            ngram: value
            for ngram, value in reference_features(row.text).items()
            if ngram in ratios
        }
        margin = sum(
            value * ratios[ngram] * weights[hash_ngram(ngram)]
            for ngram, value in features.items()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin - model.intercept)))


def test_size_limits_downsample_examples_and_keep_all_significant_ngrams(spark):
    docs = create_corpus_df(spark, ROWS)
    labels = create_labels_df(spark, LABELS)
    sampled_df = docs.join(labels, "doc_id").where("pmod(xxhash64(1, text), 400) < 200")
    ratios = sorted(
        reference_feature_ratios(sampled_df.select("text", "toxic").collect()).values()
    )
    for limit_kwargs in ({"max_examples": 200}, {"max_model_bytes": 24 * len(ratios)}):
        assert sorted(
            toxicity.train(docs, labels, **limit_kwargs).ratios
        ) == pytest.approx(ratios)


def test_model_trained_on_empty_corpus_keeps_all_rows(spark):
    model = toxicity.train(create_corpus_df(spark, []), create_labels_df(spark, LABELS))
    assert model.drop_toxic(create_corpus_df(spark, ROWS)).count() == len(ROWS)
