"""Corpus operators exposed as ``(spark, data_dir)`` queries with their production parameters.

The data directory contains the Parquet tables ``documents(doc_id, text, ...)``,
``labels(doc_id, toxic)``, ``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and
``embeddings(vec_id, embedding)``. Results have one row per input row, and long values are replaced
by their SHA-256 digests so that runs are cheap to store and compare.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from specimill.functions.sql import with_columns, aliased_columns, quoted
from specimill.llm import bpe, measures, pii, toxicity
from specimill.llm.alignment import align_tokens
from specimill.llm.decontamination import find_leaks
from specimill.llm.embeddings import near_duplicate_vectors
from specimill.llm.lines import remove_repeated_lines
from specimill.llm.quality import evaluate_quality
from specimill.llm.secrets import GENERIC_RULES, STANDARD_RULES, SecretLedger
from specimill.llm.simhash import near_duplicate_groups
from specimill.llm.substrings import remove_repeated_passages
from specimill.llm.urls import SiteRule, filter_urls, find_unsafe_pages
from specimill.llm.vocabularies import TokenizerPair
from specimill.runtime import files
from specimill.runtime.session import with_defaults
from specimill.runtime.workspace import new_work_path

# Hold out 20% of the documents to evaluate the classifier.
IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"

SITE_RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

TOKEN_DIGESTS = {
    "n_tokens": "bigint(size(token_ids))",
    "ids_sha256": "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256)",
    "decoded_sha256": "sha2(decoded, 256)",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return with_defaults(spark).read.parquet(files.join(data_dir, f"{name}.parquet"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HOLDOUT}")
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def load_word_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the BPE codec with end-of-word markers from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.BytePairCodec.from_file(files.join(directory, "word_bpe_49k.json"))


def load_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    filenames = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return TokenizerPair.from_files(
        *(files.join(directory, name) for name in filenames)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in an earlier document and summarize the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = r"trim(regexp_replace(text, r'[ \t-\r]{2,}|[\t-\r]', ' '))"
    digest = aliased_columns(kept_sha256=f"sha2({normalized_text}, 256)")
    return cleaned.select("doc_id", "n_words", "n_removed", *digest)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), load_word_codec(), decoded=True
    )
    return encoded.select("doc_id", *aliased_columns(**TOKEN_DIGESTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted toxicity probability for each document."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        *aliased_columns(
            held_out=IS_HOLDOUT, score="score", predicted="int(score >= 0.5)"
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. The counts and digest cover only rule-based matches."""
    scanned = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *_summarize_spans("pii", "s.pattern IS NULL", pii.KINDS)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document. The counts and digest cover only the generic rules.

    The generic rules are recorded in the ledger first, so the full scan applies only the rest.
    """
    docs = read_table(spark, data_dir, "documents")
    ledger = SecretLedger(spark, new_work_path(spark, "ledger"))
    ledger.update(docs, GENERIC_RULES)
    scanned = ledger.scan(docs, STANDARD_RULES)
    kinds = [rule.kind for rule in GENERIC_RULES]
    is_generic = f"s.kind IN ({', '.join(map(quoted, kinds))})"
    return scanned.select("doc_id", *_summarize_spans("secrets", is_generic, kinds))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails on those alone, and its ``kept`` flag."""
    report = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=report
    )
    base_failed = aliased_columns(
        base_failed="n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
    )
    return evaluated.select(
        "doc_id", *(measure.__name__ for measure in report), *base_failed, "kept"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    removed_count = aliased_columns(n_removed="size(removed_lines)")
    return cleaned.select("doc_id", "n_lines", *removed_count, "removed_lines", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and match spans.

    ``mentions`` lists matched items that are too short to contaminate a longer document.
    """
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids = "array_sort(array_distinct(leaks.item_id))"
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.item_id, s.start, s.end)), ',')".format
    summary = aliased_columns(
        contaminated="size(leaks) > 0",
        n_items=f"size({item_ids})",
        item_ids=f"array_join({item_ids}, ',')",
        spans=format_spans("leaks"),
        mentions=format_spans("mentions"),
    )
    return find_leaks(*tables).select("doc_id", *summary)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page against the site rules, using the crawl's unsafe pages as the blocklist."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = filter_urls(
        pages.select("page_id", "url"), find_unsafe_pages(pages), SITE_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.9) and its group's first vector."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alignment between each document's byte-level and SentencePiece tokens."""
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), load_tokenizer_pair()
    )
    digest = "if(groups = '', '', sha2(groups, 256))"
    return with_columns(aligned.agreement(), groups_sha256=digest).drop("groups")


def _summarize_spans(
    spans_col: str, base_predicate: str, kinds: Iterable[str]
) -> list[Column]:
    """Build counts and a digest of spans ``s`` matching ``base_predicate``, and a list of all spans."""
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    base_spans = f"filter({spans_col}, s -> {base_predicate})"
    counts = {
        f"n_{k}": f"bigint(size(filter({base_spans}, s -> s.kind = '{k}')))"
        for k in kinds
    }
    return aliased_columns(
        **counts,
        base_sha256=f"sha2({format_spans(base_spans)}, 256)",
        spans=format_spans(spans_col),
    )
