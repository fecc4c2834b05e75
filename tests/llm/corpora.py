"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is unlikely to collide with that of another seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdklmnprstv" for vowel in "aeiouéü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "xyß𝄞"
) -> str:
    """Apply ``n_edits`` random insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * n_inserted
            + text[position + n_deleted :]
        )
    return text


# Null ids and texts, blank and very long texts, a duplicate row and two texts with the same id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (None, None),
    (None, generate_text(9004, 40)),
    (9004, generate_text(9004, 40)),
    (9005, generate_text(9005, 30)),
    (9005, generate_text(9005, 30)),
    (9005, generate_text(9006, 30)),
    (
        -9007,
        "İstanbul\u00a0ΟΔΟΣ \U0001f600\x00 e\u0301\u2028漢字\r\n\r\n"
        + generate_text(9007, 20),
    ),
    (2**62, generate_text(9008, 100_000)),
    (9009, "z" * 50_000),
]


def _to_arrow_table(rows, id_column: str = "doc_id") -> pa.Table:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    return pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def create_corpus_df(spark, rows, id_column: str = "doc_id"):
    return spark.createDataFrame(_to_arrow_table(list(rows), id_column))


def write_corpus(
    data_dir, rows, name: str = "documents", id_column: str = "doc_id"
) -> str:
    pq.write_table(_to_arrow_table(list(rows), id_column), data_dir / f"{name}.parquet")
    return str(data_dir)


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, ignoring order but counting duplicates."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def expected_span_summary(doc_id, spans: list[tuple[str, int, int]], kinds) -> tuple:
    """Return the counts and digest expected from span queries for ``(kind, start, end)`` spans."""
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return (
        doc_id,
        *counts,
        sha256(",".join("{}:{}:{}".format(*span) for span in sorted_spans)),
    )
