"""Tests for secret scanning. All credentials are fake test data."""

import random
import re

from specimill.llm import queries
from specimill.llm.secrets import FORMAT_RULES, GENERIC_RULES, SecretLedger, SecretRule
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus_df,
    expected_span_summary,
    write_corpus,
)

SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_rule_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match.group(group)) >= min_length
    ]


def test_query_matches_reference_regexes(spark, sample_texts, tmp_path):
    fragments = [
        *" =:\"'\n😀",
        "token=",
        "PassWord",
        "api_key: ",
        "\u017fecret=",
        "abc",
        "AKIA",
    ]
    fragments += ["EXAMPLE0", "0123456789ab", "deadbeef" * 3]
    rng = random.Random(1)
    fuzz_rows = [
        (10_000 + n, "".join(rng.choices(fragments, k=n % 16))) for n in range(2000)
    ]
    rows = [
        *sample_texts,
        *EDGE_CASE_ROWS,
        *fuzz_rows,
        (1, "token=token: abcdefg"),
        (2, "ab" * 200_000),
    ]
    actual = queries.secret_scan(spark, write_corpus(tmp_path, rows)).collect()
    expected = [
        expected_span_summary(doc_id, find_rule_matches(text), list(RULES))
        for doc_id, text in rows
    ]
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)


def test_scans_only_new_text_rule_pairs_and_reports_findings_for_all_paths(
    spark, tmp_path
):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))

    def scan(revisions, rules):
        """Return the secret kinds per revision and the number of newly scanned (text, rule) pairs."""
        count_before = ledger.entries().selectExpr("explode(versions)").count()
        df = spark.createDataFrame(revisions, "path string, revision int, text string")
        findings = to_multiset(
            ledger.scan(df, rules).selectExpr("path", "revision", "secrets.kind")
        )
        return (
            findings,
            ledger.entries().selectExpr("explode(versions)").count() - count_before,
        )

    history = [
        ("a", 1, "token=made-up"),
        ("a", 2, "pin 1234"),
        ("b", 1, "token=made-up"),
    ]
    base_findings = [("a", 1, ["assign"]), ("b", 1, ["assign"])]
    assert scan(history, GENERIC_RULES) == (
        to_multiset([*base_findings, ("a", 2, [])]),
        2 * 3,
    )
    assert scan(history, GENERIC_RULES) == (
        to_multiset([*base_findings, ("a", 2, [])]),
        0,
    )

    history += [("c", 1, "token=made-up"), ("c", 2, None)]
    base_findings += [("c", 1, ["assign"]), ("c", 2, [])]
    new_rule = SecretRule("pin", "pin [0-9]{4}")
    updated_rule = SecretRule("pin", "pin [0-9]{6}")
    assert scan(history, [*GENERIC_RULES, new_rule]) == (
        to_multiset([*base_findings, ("a", 2, ["pin"])]),
        4 + 2,
    )
    assert scan(history, [*GENERIC_RULES, updated_rule]) == (
        to_multiset([*base_findings, ("a", 2, [])]),
        3,
    )


def test_detects_known_credential_formats(spark, tmp_path):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-made-up-for-test",
        "web_token": "eyJMADEUPXX.eyJMADEUPXX.MADEUPXX",
        "url_password": "://user:made-up@",
    }
    docs = create_corpus_df(
        spark, enumerate(f"é {sample} end" for sample in samples.values())
    )
    actual = SecretLedger(spark, str(tmp_path)).scan(docs).collect()
    assert {
        s.kind: row.text[s.start : s.end] for row in actual for s in row.secrets
    } == samples


def test_query_applies_each_rule_once_over_two_scans(spark, tmp_path, monkeypatch):
    scan_counts = []
    original_update = SecretLedger._update
    monkeypatch.setattr(
        SecretLedger,
        "_update",
        lambda *args: scan_counts.append(original_update(*args)),
    )
    rows = [(1, "token=made-up xoxb-made-up-for-test"), (2, "plain"), (3, "plain")]
    actual = (
        queries.secret_scan(spark, write_corpus(tmp_path, rows))
        .filter("doc_id = 1")
        .first()
    )
    assert scan_counts == [2 * len(GENERIC_RULES), 2 * len(FORMAT_RULES)]
    assert actual.spans == "assign:0:13,slack_token:14:35"
