"""Tests for PII detection. All addresses and numbers are fake test data."""

import random
import re
import time
from collections import defaultdict

import pytest

from specimill.llm import pii, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus_df,
    generate_text,
    expected_span_summary,
    write_corpus,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(digits):
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda ip: all(int(octet) <= 255 for octet in ip.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda number: is_valid_card_number(extract_digits(number)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: 10 <= len(extract_digits(number)) <= 15,
    ),
}


def find_rule_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match.group())
    ]


def collect_pattern_matches(df):
    return to_multiset(
        (row.doc_id, span.kind, row.text[span.start : span.end])
        for row in df.collect()
        for span in row.pii
        if span.pattern
    )


def test_rule_based_detection_matches_reference_regexes(spark, sample_texts, tmp_path):
    fragments = [
        *" .-+@_(\n😀é0",
        "a@b.cd",
        "1.2.3.4",
        "256",
        "000",
        "4111 1111 1111 1111",
    ]
    fragments += [
        "+1 (555) 010-2345",
        "x.y",
        "79927398713",
        "+378282246310005",
        "9" * 25,
    ]
    rng = random.Random(1)
    fuzz_rows = [
        (10_000 + n, "".join(rng.choices(fragments, k=n % 14))) for n in range(1500)
    ]
    rows = sample_texts + EDGE_CASE_ROWS + fuzz_rows
    actual = queries.personal_data(spark, write_corpus(tmp_path, rows)).collect()
    expected = [
        expected_span_summary(doc_id, find_rule_matches(text), list(RULES))
        for doc_id, text in rows
    ]
    assert to_multiset(row[:6] for row in actual) == to_multiset(expected)
    spans_by_doc = {row.doc_id: row.spans.split(",") for row in actual}
    for doc_id, text in fuzz_rows:
        assert {"{}:{}:{}".format(*span) for span in find_rule_matches(text)} <= set(
            spans_by_doc[doc_id]
        )


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    local_numbers = [f"020 7946 0{n:03}" for n in range(12)]
    texts = [f"Ring me on +44 20 7946 1{n:03}" for n in range(60)]
    texts += [f"😀 ring ME on {number}." for number in local_numbers]
    texts += [f"Fax: {number}" for number in [*local_numbers, "(0161) 496-0000"]]
    texts += [f"mail to: user{n}@example.org" for n in range(9)] + [
        "Mail to: jo[at]example.org."
    ]
    # Low-confidence contexts: one mostly matches non-PII, the other only repeats a single seed.
    texts += [f"Order {n}-4711-0815" for n in range(30)] + ["Order +44 20 7946 1000"]
    texts += ["Host 192.0.2.1"] * 50 + ["Host build-20250101"]
    docs = create_corpus_df(spark, enumerate(texts))

    first_round_matches = [
        (60 + n, "phone", number) for n, number in enumerate(local_numbers)
    ]
    first_round_matches.append((94, "email", "jo[at]example.org"))
    later_matches = [
        (72 + n, "phone", number)
        for n, number in enumerate([*local_numbers, "(0161) 496-0000"])
    ]
    assert collect_pattern_matches(
        pii.find_personal_data(docs, rounds=1)
    ) == to_multiset(first_round_matches)
    assert collect_pattern_matches(pii.find_personal_data(docs)) == to_multiset(
        first_round_matches + later_matches
    )


def test_handles_long_character_runs_and_many_matches(spark):
    rows = [
        (1, "7" * 200_000),
        (2, "a" * 200_000 + " @"),
        (3, "me@" + "a." * 100_000 + "org"),
        (4, " ".join(f"é{n}@example.org" for n in range(5000))),
        (5, generate_text(5, 50_000) + " 192.0.2.7"),
    ]
    pii_df = pii.find_personal_data(create_corpus_df(spark, rows))
    summary_df = pii_df.selectExpr(
        "doc_id", "size(pii)", "array_max(pii.end) = length(text)"
    )
    expected = [(1, 0, None), (2, 0, None), (3, 1, True), (4, 5000, True), (5, 1, True)]
    assert to_multiset(summary_df) == to_multiset(expected)


def test_scans_megabyte_of_digits_or_punctuation_within_time_limit(spark):
    texts = [
        unit * 500_000 + suffix
        for unit, suffix in [("1 ", "1x"), ("1/", "1x"), ("@:", "")]
    ]
    docs = create_corpus_df(
        spark, enumerate(f"{text} to me@example.org" for text in texts)
    )
    start_time = time.monotonic()
    actual_df = pii.find_personal_data(docs).selectExpr(
        "pii.kind", "pii[0].end = length(text)"
    )
    assert to_multiset(actual_df) == to_multiset([(["email"], True)] * 3)
    assert time.monotonic() - start_time < 90


def test_pattern_confidence_matches_reference_implementation(spark):
    rng = random.Random(2)
    candidates = [f"id-{n:04}" for n in range(25)]
    seeds = {f"u{n}@example.org": "email" for n in range(40)}
    seeds |= {f"192.0.2.{n}": "ip" for n in range(40)}
    values_by_pattern = {
        f"{word} _": {
            *rng.sample(
                [s for s in seeds if seeds[s] == ("email", "ip")[n % 2]], 36 - 3 * n
            ),
            *rng.sample(candidates[n % 2 * 10 :][:15], 4 + n),
        }
        for n, word in enumerate("abcdefghijkl")
    }
    evidence = {seed: 1.0 for seed in seeds.items()}
    scores_by_round = [{}]
    for _ in range(4):
        support = defaultdict(float)
        for (value, kind), confidence in evidence.items():
            for pattern in (
                pattern
                for pattern in values_by_pattern
                if value in values_by_pattern[pattern]
            ):
                support[pattern, kind] += round(confidence, 6) / (
                    len(values_by_pattern[pattern]) + 3
                )
        scores_by_round.append(
            {key: score for key, score in support.items() if score >= 0.61}
        )
        if len(scores_by_round[-1]) == len(scores_by_round[-2]):
            break
        evidence = {seed: 1.0 for seed in seeds.items()}
        for (pattern, kind), confidence in scores_by_round[-1].items():
            for value in values_by_pattern[pattern]:
                evidence[value, kind] = max(evidence.get((value, kind), 0), confidence)

    texts = [
        pattern.replace("_", value)
        for pattern in values_by_pattern
        for value in values_by_pattern[pattern]
    ]
    pii_df = pii.find_personal_data(
        create_corpus_df(spark, enumerate(texts)), min_confidence=0.61
    )
    spans = pii_df.selectExpr("inline(pii)").filter("pattern IS NOT NULL").collect()
    assert 0 < len(scores_by_round[1]) < len(scores_by_round[-1])
    assert {(s.pattern, s.kind): s.confidence for s in spans} == pytest.approx(
        scores_by_round[-1]
    )
