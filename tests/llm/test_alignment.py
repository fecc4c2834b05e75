"""Test token alignment against a byte-level reference that tokenizes each text in full."""

import os
import random
import re
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from specimill.llm import queries
from specimill.llm.alignment import align_tokens
from specimill.runtime.session import with_defaults
from specimill.runtime.settings import BROADCAST_BYTES
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus_df,
    generate_text,
    sha256,
    write_corpus,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
]
EDGE_CASE_FRAGMENTS += [
    "a",
    "the",
    "é",
    "漢",
    "\U0001f600",
    "'s",
    "'",
    "12",
    ".",
    "e\u0301",
    "\ufffd",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x41>", "Ġ"]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(count)
    ]
    return texts + ["", "a ▁b", "▁", "a" + " " * 70 + "b "]


@cache
def libraries() -> tuple:
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + n): byte for n, byte in enumerate(non_printable)}
    return (
        tokenizer_a,
        SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model"),
        char_to_byte,
    )


def reference_tokens(text: str | None) -> list[list[tuple[int, bytes]]]:
    """Return the (id, bytes) of each token from tokenizers A and B."""
    tokenizer_a, tokenizer_b, char_to_byte = libraries()
    if not text:
        return [[], []]
    encoded = tokenizer_a.encode(" " + text, add_special_tokens=False)
    tokens_a = [
        (token_id, bytes(map(char_to_byte.get, token)))
        for token_id, token in zip(encoded.ids, encoded.tokens)
    ]
    tokens_b = []
    for token_id in tokenizer_b.encode(text):
        piece = tokenizer_b.id_to_piece(token_id)
        byte_match = re.fullmatch("<0x(..)>", piece)
        tokens_b.append(
            (
                token_id,
                (
                    bytes.fromhex(byte_match[1])
                    if byte_match
                    else piece.replace("▁", " ").encode()
                ),
            )
        )
    decoded = {b"".join(data for _, data in tokens) for tokens in (tokens_a, tokens_b)}
    return [tokens_a, tokens_b] if decoded == {(" " + text).encode()} else [[], []]


def reference_links(text: str | None) -> list[tuple]:
    """Return (group, a_index, b_index, a_id, b_id, start, end) for tokens whose bytes overlap."""
    tokens_a, tokens_b = tokenizations = reference_tokens(text)
    byte_to_token = (
        [index for index, (_, data) in enumerate(tokens) for _ in data]
        for tokens in tokenizations
    )
    links = []
    group = -1
    previous = (-1, -1)
    offset = 0
    for (a_index, b_index), size in Counter(zip(*byte_to_token)).items():
        group += a_index != previous[0] and b_index != previous[1]
        links.append(
            (
                group,
                a_index,
                b_index,
                tokens_a[a_index][0],
                tokens_b[b_index][0],
                offset,
                offset + size,
            )
        )
        previous = (a_index, b_index)
        offset = offset + size
    return links


def reference_agreement(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected rows of ``agreement`` and ``pairs``."""
    doc_links = [(doc_id, reference_links(text)) for doc_id, text in rows]
    pair_counts = Counter(link[3:5] for _, links in doc_links for link in links)
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    summaries = []
    for doc_id, links in doc_links:
        groups = {}
        for group, a_index, b_index, a_id, b_id, *_ in links:
            tokens_a, tokens_b = groups.setdefault(group, ({}, {}))
            tokens_a[a_index], tokens_b[b_index] = str(a_id), str(b_id)
        serialized_groups = ";".join(
            "|".join(",".join(s.values()) for s in g) for g in groups.values()
        )
        sizes = [len({link[field] for link in links}) for field in (1, 2, 0)]
        n_best = sum(pair_counts[link[3:5]] == max_counts[link[4]] for link in links)
        count_sum = sum(pair_counts[link[3:5]] for link in links)
        summaries.append(
            (doc_id, *sizes, len(links), n_best, count_sum, serialized_groups)
        )
    return summaries, [
        (*pair, n, n == max_counts[pair[1]]) for pair, n in pair_counts.items()
    ]


def test_query_matches_byte_level_reference(spark, tmp_path, sample_texts):
    rows = [
        *sample_texts,
        *EDGE_CASE_ROWS,
        *enumerate(generate_edge_case_texts(300), 10**6),
    ]
    result_df = queries.token_alignment(spark, write_corpus(tmp_path, rows))
    bigint_columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
    )
    assert result_df.dtypes == [
        *((name, "bigint") for name in bigint_columns),
        ("groups_sha256", "string"),
    ]
    expected = [
        (*row[:-1], row[-1] and sha256(row[-1])) for row in reference_agreement(rows)[0]
    ]
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 1 << 28])
def test_alignment_matches_reference_at_any_broadcast_threshold(spark, broadcast_bytes):
    session = with_defaults(spark.newSession())
    session.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    rows = [(n % 25, generate_text(n % 30, 60)) for n in range(40)] + [
        (None, "a b"),
        (7, None),
        (8, "▁"),
    ]
    alignment = align_tokens(
        create_corpus_df(session, rows), queries.load_tokenizer_pair()
    )
    summaries, pairs = reference_agreement(rows)
    assert to_multiset(alignment.agreement()) == to_multiset(summaries)
    assert to_multiset(alignment.pairs) == to_multiset(pairs)
    assert to_multiset(alignment.links()) == to_multiset(
        (doc_id, *link) for doc_id, text in rows for link in reference_links(text)
    )


@pytest.mark.parametrize("by_phrase", [True, False])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, by_phrase):
    monkeypatch.setattr("specimill.llm.vocabularies._KNOWN_BYTES", 500_000)
    tokenizer_pair = queries.load_tokenizer_pair()
    texts = generate_edge_case_texts(20_000)
    assert tokenizer_pair.by_phrase
    encode = replace(tokenizer_pair, by_phrase=by_phrase).encoder()
    batches = [
        encode(pa.array(texts[start : start + 1000]))
        for start in range(0, len(texts), 1000)
    ]
    packed_columns = map(pa.concat_arrays, zip(*batches))
    for text, *buffers in zip(
        texts, *(column.to_pylist() for column in packed_columns)
    ):
        actual_ids = [
            np.frombuffer(buffer, tokenizer_pair.id_type).tolist() for buffer in buffers
        ]
        assert actual_ids == [
            [token_id for token_id, _ in tokens] for tokens in reference_tokens(text)
        ], repr(text)
