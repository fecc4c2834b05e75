"""A toxicity classifier: a linear model over character n-grams scaled by naive Bayes ratios.

The method is that of Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss so that
scores are probabilities. N-grams are extracted within words, including word boundaries, which lets
the model recognise unseen inflections and misspellings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.llm import arrays
from specimill.llm.corpus import TEXT, split_into_blocks, map_text_blocks
from specimill.llm.texts import (
    NormalizedCodePoints,
    TokenizedTexts,
    make_list_array,
    make_struct_array,
)
from specimill.runtime.sizing import fits_broadcast
from specimill.runtime.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch,
)

_NGRAM_SIZES = range(3, 9)
_HASH_BITS = 40
_BLOCK_BYTES = 2 << 20

# An n-gram is selected if it is at least e times as frequent in one class as in the other, and the
# difference is significant under a G-test (p of about 0.0001).
_MIN_LOG_COUNT_RATIO = 1
_MIN_G_STATISTIC = 15

# Counts are summed in fixed point so that the model does not depend on summation order.
_FIXED_POINT_SCALE = 1000
# A task flushes its partial counts once it holds more than this many.
_MAX_COUNTS_PER_TASK = 500_000
# Counting materializes every n-gram, about two per character, so it uses smaller blocks.
_COUNTING_BLOCK_BYTES = 128 << 10

# Memory used per label while the broadcast table is being built.
_LABEL_BYTES = 256
# An n-gram has a hash, a ratio and a weight.
_NGRAM_BYTES = 24

_NUM_ITERATIONS = 300
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes, with the log-count ratio and the fitted weight of each."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a text is toxic. Only the text column is used.

        A null or empty text gets the same score as a text with none of the model's n-grams.
        """
        return docs.withColumn(
            "score", map_text_blocks(self._scores, "double", block_bytes=_BLOCK_BYTES)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(
            map_text_blocks(self._scores, "double", block_bytes=_BLOCK_BYTES)
            < threshold
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_ids, ngram_ids, values = _extract_features(texts, self.ngrams)
        terms = values * self.ratios[ngram_ids] * self.weights[ngram_ids]
        return pa.array(
            _sigmoid(np.bincount(text_ids, terms, len(texts)) + self.intercept)
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000_000,
    max_model_bytes: int = 256 << 20,
    max_fit_values: int = 2_000_000,
    regularization: float = 1.0,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels(doc_id, toxic)``.

    The model keeps every discriminative n-gram in its examples. Its size is limited only by
    deterministically sampling about ``max_examples`` examples, and halving the sample until the
    model fits in ``max_model_bytes``. The weights are fitted in a single process, on all of those
    examples if they total at most ``max_fit_values`` feature values, else on a sample of that size.

    Other labels, null ids and any ``toxic`` column in the documents are ignored. Examples are
    deduplicated by text and label, so a text with both labels counts once for each and favours
    neither. If a class is missing no n-grams are selected, and with no examples no text is toxic.
    """
    with scratch(docs.sparkSession):
        labelled, count = materialize_with_count(_build_training_examples(docs, labels))
        while True:
            examples = labelled.filter(
                f"pmod(xxhash64(1, text), {count or 1}) < {max_examples}"
            )
            selected_ngrams, n_ngrams = materialize_with_count(
                _select_discriminative_ngrams(examples)
            )
            if n_ngrams * _NGRAM_BYTES <= max_model_bytes or not n_ngrams:
                break
            max_examples = min(max_examples, count) // 2
        table = selected_ngrams.toArrow().sort_by("ngram")
        ngrams = table["ngram"].to_numpy()
        ratios = table["ratio"].to_numpy()
        sample = _sample_training_data(examples, ngrams, max_fit_values)
    return ToxicityModel(
        ngrams, ratios, *_fit_logistic_regression(sample, ratios, regularization)
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    valid_labels = materialize(valid_labels, "labels")
    if fits_broadcast(valid_labels, str(_LABEL_BYTES)):
        valid_labels = valid_labels.hint("broadcast")
    texts = docs.select("doc_id", *aliased_columns(text=TEXT))
    return texts.join(valid_labels, "doc_id").select("toxic", "text").distinct()


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as parallel arrays of text index, n-gram id and ``1 + log(count)``.

    An n-gram's id is its hash. If a ``vocabulary`` of hashes is given, only n-grams in it are
    returned and the id is the index into it.
    """
    words = TokenizedTexts(texts)
    code_points = NormalizedCodePoints(
        words.encoded.dictionary, margin=1, filler=ord(" ")
    )
    char_to_word = arrays.parent_indices(code_points.offsets)
    index = None if vocabulary is None else arrays.HashIndex(vocabulary, _HASH_BITS)
    ngram_word_ids, ngrams = [], []
    for size in _NGRAM_SIZES:
        hashes = (
            arrays.rolling_hashes(code_points.codes, size) >> 64 - _HASH_BITS
        ).view(np.int64)
        starts, ngram_ids = (
            index.find(hashes) if index else (np.arange(len(hashes)), hashes)
        )
        within_word = char_to_word[starts] == char_to_word[starts + size - 1]
        ngram_word_ids.append(char_to_word[starts[within_word]])
        ngrams.append(ngram_ids[within_word])
    ngram_word_ids = np.concatenate(ngram_word_ids)
    ngrams = np.concatenate(ngrams)[np.argsort(ngram_word_ids, kind="stable")]
    sizes = np.bincount(ngram_word_ids, minlength=len(code_points.sizes))

    word_ids = words.encoded.indices.to_numpy()
    text_word_keys = (arrays.parent_indices(words.offsets) << 32 | word_ids)[
        sizes[word_ids] > 0
    ]
    text_word_keys, counts = np.unique(text_word_keys, return_counts=True)
    text_ids, word_ids = np.divmod(text_word_keys, 1 << 32)
    text_ngrams = ngrams[
        arrays.concat_ranges(arrays.sizes_to_offsets(sizes)[word_ids], sizes[word_ids])
    ]
    keys = np.repeat(text_ids << _HASH_BITS, sizes[word_ids]) | text_ngrams
    keys, counts = _sum_by_key(keys, np.repeat(counts, sizes[word_ids]))
    return keys >> _HASH_BITS, keys & ((1 << _HASH_BITS) - 1), 1 + np.log(counts)


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray, sort_kind: str = "quicksort"
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind=sort_kind)
    keys = keys[order]
    group_starts = np.flatnonzero(arrays.run_start_mask(keys))
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the feature values of a partition's examples by n-gram and class."""

    def build_batch() -> pa.RecordBatch:
        toxic = sums * (keys & 1)
        return pa.record_batch(
            {"ngram": keys >> 1, "toxic": toxic, "clean": sums - toxic}
        )

    keys = sums = np.empty(0, np.int64)
    for batch in batches:
        for block in split_into_blocks(batch["text"], _COUNTING_BLOCK_BYTES):
            text_ids, ngram_ids, values = _extract_features(batch["text"][block])
            block_keys = ngram_ids << 1 | batch["toxic"][block].to_numpy()[text_ids]
            block_keys, block_sums = _sum_by_key(
                block_keys, np.rint(values * _FIXED_POINT_SCALE).astype(np.int64)
            )
            # The stable sort merges two sorted runs in one pass.
            keys, sums = _sum_by_key(
                np.append(keys, block_keys), np.append(sums, block_sums), "stable"
            )
            if len(keys) > _MAX_COUNTS_PER_TASK:
                yield build_batch()
                keys = sums = np.empty(0, np.int64)
    yield build_batch()


def _select_discriminative_ngrams(examples: DataFrame) -> DataFrame:
    """Return the ``ngram`` hash and log-count ``ratio`` of every discriminative n-gram."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "ngram bigint, toxic bigint, clean bigint"
    )
    sums = {"toxic": "sum(toxic)", "clean": "sum(clean)"}
    counts, totals = materialize_with_metrics(
        partial_counts.groupBy("ngram").agg(*aliased_columns(**sums)), **sums
    )
    if not totals["toxic"] or not totals["clean"]:
        return counts.selectExpr("ngram", "0D AS ratio").filter("false")

    toxic_fraction = totals["toxic"] / (totals["toxic"] + totals["clean"])
    counts = with_columns(
        counts,
        toxic=f"toxic / {_FIXED_POINT_SCALE}",
        clean=f"clean / {_FIXED_POINT_SCALE}",
    )
    # Correct for class imbalance by scaling each count as if all examples were of that class.
    counts = with_columns(
        counts,
        if_toxic=f"toxic / {toxic_fraction}D",
        if_clean=f"clean / {1 - toxic_fraction}D",
    )
    g_statistic = " + ".join(
        f"coalesce(2 * {label} * ln(if_{label} / (toxic + clean)), 0)" for label in sums
    )
    scored = with_columns(
        counts, ratio="ln((if_toxic + 1) / (if_clean + 1))", g=g_statistic
    )
    return scored.filter(
        f"abs(ratio) >= {_MIN_LOG_COUNT_RATIO} AND g >= {_MIN_G_STATISTIC}"
    ).select("ngram", "ratio")


def _sample_training_data(
    examples: DataFrame, ngrams: np.ndarray, max_values: int
) -> pa.Table:
    """Collect labels and features, sampling by text hash if there are over ``max_values`` values."""

    def featurize(texts: pa.Array) -> pa.Array:
        text_ids, ngram_ids, values = _extract_features(texts, ngrams)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return make_list_array(
            offsets, make_struct_array(ngram=ngram_ids, value=values.astype(np.float32))
        )

    features = map_text_blocks(
        featurize, "array<struct<ngram: int, value: float>>", block_bytes=_BLOCK_BYTES
    )
    featurized = examples.select(
        "toxic", *aliased_columns(lot="xxhash64(text)"), features.alias("features")
    )
    featurized, metrics = materialize_with_metrics(
        featurized, values="sum(size(features) + 1L)"
    )
    sample = featurized.filter(f"pmod(lot, {metrics['values'] or 1}) < {max_values}")
    return sample.toArrow().sort_by([("lot", "ascending"), ("toxic", "ascending")])


def _fit_logistic_regression(
    sample: pa.Table, ratios: np.ndarray, regularization: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with full-batch Adam; return weights and intercept."""
    labels = sample["toxic"].to_numpy()
    features = sample["features"].combine_chunks()
    example_ids = features.value_parent_indices().to_numpy()
    ngram_ids, values = (field.to_numpy() for field in features.flatten().flatten())
    ngram_ids = ngram_ids.astype(np.intp)
    scaled = values * ratios[ngram_ids]

    parameters, first_moment, second_moment = np.zeros((3, len(ratios) + 1))
    parameters[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    for step in range(1, _NUM_ITERATIONS + 1):
        margins = (
            np.bincount(example_ids, scaled * parameters[ngram_ids], len(labels))
            + parameters[-1]
        )
        errors = _sigmoid(margins) - labels
        loss_gradient = np.bincount(
            ngram_ids, scaled * errors[example_ids], len(ratios)
        )
        gradient = np.append(
            loss_gradient + regularization * parameters[:-1], errors.sum()
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = _LEARNING_RATE * (1 - step / (_NUM_ITERATIONS + 1))
        parameters -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
    return parameters[:-1], float(parameters[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
