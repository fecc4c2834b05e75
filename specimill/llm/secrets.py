"""Incremental secret scanning that applies each rule only once per distinct text.

A ledger keyed by content SHA-256 records which rule versions have been applied and their findings.
After a new crawl, additional history or a rule change, only the (content, rule version) pairs
missing from the ledger are scanned. The ledger stores offsets, never the secret values.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from specimill.functions.sql import with_columns, aliased_columns, quoted, struct_of
from specimill.llm.corpus import TEXT, with_lookup_columns
from specimill.llm.spans import find_regex_spans
from specimill.runtime import files
from specimill.runtime.sizing import fits_broadcast
from specimill.runtime.workspace import materialize, materialize_with_metrics, scratch

_BLOB_HASH = f"unhex(sha2({TEXT}, 256))"
_LEDGER_SCHEMA = """blob binary, versions array<string>,
    findings array<struct<version: string, start: int, end: int>>"""


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule that reports matches whose capture ``group`` is at least ``min_chars`` long."""

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Fingerprint that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, access key IDs, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/:@]++@"),
)

STANDARD_RULES = GENERIC_RULES + FORMAT_RULES


class SecretLedger:
    """An append-only Parquet table of scan results at ``path``.

    Entries are independent, so interrupted or concurrent scans are safe. At worst, they leave work
    for a later scan or duplicate some work.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        files.make_folder(path)

    def entries(self) -> DataFrame:
        """Read the ledger: ``blob``, the rule ``versions`` applied in one scan, and ``findings``."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def update(
        self, docs: DataFrame, rules: Sequence[SecretRule] = STANDARD_RULES
    ) -> int:
        """Scan the distinct (``text``, rule) pairs missing from the ledger and return their count."""
        with scratch(self.spark):
            return self._update(docs, _distinct_blob_hashes(docs), _distinct(rules))

    def scan(
        self, docs: DataFrame, rules: Sequence[SecretRule] = STANDARD_RULES
    ) -> DataFrame:
        """Update the ledger and add a ``secrets`` column.

        Only ``text`` is read, so rows can be documents or file revisions from any path. Each secret
        has ``start`` and ``end`` (code point offsets, end exclusive) and its rule's ``kind``.
        Secrets are sorted by start, then by rule order. Null text is treated as an empty string.
        """
        rules = _distinct(rules)
        with scratch(self.spark) as materialize_result:
            blobs = _distinct_blob_hashes(docs)
            self._update(docs, blobs, rules)
            secrets = materialize_result(self._secrets(blobs, rules), "secrets")
        return with_lookup_columns(
            docs, secrets, _BLOB_HASH, secrets="coalesce({found}, array())"
        )

    def _update(
        self, docs: DataFrame, blobs: DataFrame, rules: list[SecretRule]
    ) -> int:
        entries = self.entries().join(blobs, "blob", "semi")
        applied = entries.groupBy("blob").agg(
            *aliased_columns(applied="flatten(collect_set(versions))")
        )
        requested_versions = _string_array_literal(rule.version for rule in rules)
        missing_versions = aliased_columns(
            versions=f"array_except({requested_versions}, coalesce(applied, array()))"
        )
        scan_status, metrics = materialize_with_metrics(
            blobs.join(applied, "blob", "left").select("blob", *missing_versions),
            pairs="coalesce(sum(size(versions)), 0)",
            settled="count_if(size(versions) = 0)",
        )
        if metrics["pairs"]:
            contents = docs.select(*aliased_columns(blob=_BLOB_HASH, text=TEXT))
            pending = scan_status.filter("size(versions) > 0")
            if metrics["settled"] and fits_broadcast(pending, "128"):
                # Common case: a broadcast semi join avoids shuffling already scanned texts.
                contents = contents.join(
                    pending.select("blob").hint("broadcast"), "blob", "semi"
                )
            unscanned = contents.dropDuplicates(["blob"]).join(pending, "blob")
            scanned = unscanned.select(
                "blob", "versions", *aliased_columns(findings=_findings_expr(rules))
            )
            scanned.write.mode("append").parquet(self.path)
        return metrics["pairs"]

    def _secrets(self, blobs: DataFrame, rules: list[SecretRule]) -> DataFrame:
        """Return the recorded findings for the given blobs and rule versions, grouped by blob."""
        entries = (
            self.entries().filter("size(findings) > 0").join(blobs, "blob", "semi")
        )
        findings = entries.selectExpr("blob", "inline(findings)")
        rule_position = f"int(array_position({_string_array_literal(rule.version for rule in rules)}, version))"
        current_findings = with_columns(findings, rule=rule_position).filter("rule > 0")
        kind = f"element_at({_string_array_literal(rule.kind for rule in rules)}, rule)"
        secret = f"struct(start, rule, {struct_of(start='start', end='end', kind=kind)} AS span)"
        sorted_spans = f"sort_array(collect_set({secret})).span"
        return current_findings.groupBy("blob").agg(
            *aliased_columns(secrets=sorted_spans)
        )


def _distinct_blob_hashes(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(*aliased_columns(blob=_BLOB_HASH)).distinct(), "blobs"
    )


def _distinct(rules: Sequence[SecretRule]) -> list[SecretRule]:
    if not rules:
        raise ValueError("a scan needs at least one rule")
    return list(dict.fromkeys(rules))


def _string_array_literal(values) -> str:
    return f"array({', '.join(map(quoted, values))})"


def _findings_expr(rules: list[SecretRule]) -> str:
    """Build a SQL expression that scans ``text`` with the rules listed in the row's ``versions``."""

    def build_rule_expr(rule: SecretRule) -> str:
        version = quoted(rule.version)
        captured = "m.value"
        if rule.group:
            captured = f"regexp_extract(m.value, {quoted(rule.pattern)}, {rule.group})"
        meets_min_length = f"length({captured}) >= {rule.min_chars}"
        valid_matches = (
            f"filter({find_regex_spans('text', rule.pattern)}, m -> {meets_min_length})"
        )
        finding = struct_of(version=version, start="m.start", end="m.end")
        findings = f"transform({valid_matches}, m -> {finding})"
        return f"if(array_contains(versions, {version}), {findings}, array())"

    return f"concat({', '.join(map(build_rule_expr, rules))})"
