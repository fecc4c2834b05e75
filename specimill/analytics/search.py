"""Faceted search over stored documents and keyword search over records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions.sql import with_columns, aliased_columns
from specimill.functions.text import LETTERS_AND_DIGITS
from specimill.operators.documents import parse_documents
from specimill.runtime.workspace import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


def faceted_search(
    documents: DataFrame,
    parts: Sequence[str],
    condition: Column | str,
    fields: Mapping[str, str],
) -> DataFrame:
    """Compute facet counts for the documents matching ``condition`` in a single pass.

    ``condition`` and ``fields`` are expressions over the named top-level ``parts``. Array fields
    are counted once per element, and missing values are counted under the empty string.
    """
    hits = (
        parse_documents(documents, *parts)
        .filter(condition)
        .select(*aliased_columns(**fields))
    )
    facet_structs = [
        F.struct(
            F.lit(name).alias("field"),
            (hits[position] if dtype.startswith("array") else F.array(hits[position]))
            .cast("array<string>")
            .alias("values"),
        )
        for position, (name, dtype) in enumerate(hits.dtypes)
    ]
    values = with_columns(
        hits.select(F.inline(F.array(*facet_structs))), value="explode_outer(values)"
    )
    return values.groupBy("field", *aliased_columns(value="coalesce(value, '')")).agg(
        *aliased_columns(records="count(*)")
    )


def keyword_search(
    records: DataFrame,
    words: Sequence[str],
    best: int = 100,
    columns: Sequence[str] = ("locality", "occurrence_remarks"),
) -> DataFrame:
    """Return the top ``best`` records for ``words`` by BM25, with a 1-based rank in ``place``."""
    words = sorted({word.lower() for word in words})
    if not words:
        raise ValueError("a search needs at least one word")
    word_indices = range(len(words))
    text = f"lower(concat_ws(' ', {', '.join(columns)}))"
    tokenized = with_columns(
        records, tokens=f"regexp_extract_all({text}, r'[{LETTERS_AND_DIGITS}]+', 0)"
    )
    tf_cols = [
        (F.size("tokens") - F.size(F.array_remove("tokens", word))).alias(f"uses_{n}")
        for n, word in enumerate(words)
    ]
    term_freqs = materialize(
        tokenized.select("id", F.size("tokens").alias("length"), *tf_cols)
    )

    doc_freqs = [f"count_if(uses_{n} > 0)" for n in word_indices]
    idf = ", ".join(
        f"ln(1 + (count(*) - {freq} + 0.5D) / ({freq} + 0.5D))" for freq in doc_freqs
    )
    corpus_stats = term_freqs.selectExpr(
        f"struct(avg(length) AS mean_length, array({idf}) AS rarity)"
    )
    length_norm = f"{1 - _BM25_B}D + {_BM25_B}D * length / corpus.mean_length"
    saturation = f"{_BM25_K1}D * ({length_norm})"
    score = " + ".join(
        f"corpus.rarity[{n}] * {_BM25_K1 + 1}D * uses_{n} / (uses_{n} + {saturation})"
        for n in word_indices
    )
    hits = with_columns(
        term_freqs, matched_words=" + ".join(f"int(uses_{n} > 0)" for n in word_indices)
    )
    hits = with_columns(
        hits.filter("matched_words > 0").withColumn("corpus", corpus_stats.scalar()),
        score=score,
    )
    top_hits = hits.orderBy(F.round("score", 6).desc(), "id").limit(best)
    rank_expr = "row_number() OVER (ORDER BY round(score, 6) DESC, id) AS place"
    return top_hits.selectExpr(rank_expr, "id", "matched_words", "score")
