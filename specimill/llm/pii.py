"""PII detection: rules for well-formed identifiers, and learned context patterns for the rest.

Rule matches serve as seeds. Every identifier-like string is linked to its surrounding lexical
patterns, such as "call me at _", and confidence is propagated over that bipartite graph, as in
Agichtein and Gravano's Snowball (2000): a pattern is trusted if most of its strings are labelled
with one kind, and its other strings then inherit that label. Implemented entirely in Spark SQL.
"""

from pyspark.sql import DataFrame

from specimill.functions.sql import (
    pushdown_barrier,
    with_columns,
    let,
    aliased_columns,
    quoted,
    struct_of,
)
from specimill.llm.corpus import DOCUMENT_KEY, TEXT, with_lookup_columns
from specimill.llm.spans import exclude_overlapping_spans, find_regex_spans
from specimill.runtime.workspace import materialize, materialize_with_count, scratch

_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_DIGIT = "int(substr(digits, -i, 1))"
_LUHN_TERM = f"if(i % 2 = 1, {_DIGIT}, {_DIGIT} * 2 % 10 + int({_DIGIT} > 4))"
_LUHN_CHECK = f"aggregate(sequence(1, length(digits)), 0, (total, i) -> total + {_LUHN_TERM}) % 10 = 0"

# The regex for each kind and the predicate that validates a match ``m``. The lookbehinds and
# possessive quantifiers do not change what matches. On long runs they prevent Java's regex engine
# from taking quadratic time or using a stack frame per repetition.
_SEED_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(m.value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        let(
            "digits",
            _DIGITS,
            f"if(length(digits) BETWEEN 14 AND 19, {_LUHN_CHECK}, false)",
        ),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 10 AND 15"),
}
KINDS = tuple(_SEED_RULES)

# Every seed and candidate contains one of these markers.
_PII_MARKER = r"[0-9@]|[\[(]at[\])]"
# A candidate is six or more digits in groups, or any other token containing a marker. To avoid
# quadratic time, neither regex may fail at the end of a run within which it could restart. A number
# therefore ends before a group that continues into a word, and punctuation-only tokens are matched
# and filtered out afterwards.
_GROUP = r"[0-9](?:[.-]{0,2}+[0-9])*+(?![\p{L}@_:])"
_NUMBER = rf"[+(]?(?=[0-9](?:[ ()./-]{{0,2}}+[0-9]){{5}}){_GROUP}(?:[ ()./-]{{1,2}}+{_GROUP})*+"
_TOKEN = rf"[\p{{L}}._%+-]*+(?:{_PII_MARKER})(?:[\p{{L}}0-9@._%+:-]*(?<=[\p{{L}}0-9])|[@._%+:-]*+)"
_CANDIDATE = rf"(?<![\p{{L}}0-9@._%+-])(?:{_NUMBER}|{_TOKEN})"
_IS_CANDIDATE = r"length(m.value) >= 6 AND right(m.value, 1) RLIKE r'[\p{L}0-9]'"
_CONTEXT_CHARS = 48

# Additive smoothing: score each pattern as if it had this many extra unlabelled strings, so that
# it needs several distinct seeds to be trusted.
_CONFIDENCE_SMOOTHING = 3


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.6, rounds: int = 4
) -> DataFrame:
    """Add a ``pii`` column with the spans of email addresses, IP addresses, card and phone numbers.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``confidence``, and
    the ``pattern`` that discovered it, which is null for a rule match. Spans are sorted by start,
    then in ``KINDS`` order. Rule matches are always reported, even if two kinds overlap, while
    discovered spans never overlap another span. Duplicate texts do not raise pattern confidence.
    """
    with scratch(docs.sparkSession) as persist_result:
        mentions = materialize(_extract_mentions(docs), "mentions")
        trusted_patterns = _learn_trusted_patterns(mentions, min_confidence, rounds)
        spans = persist_result(_collect_pii_spans(mentions, trusted_patterns), "pii")
    return with_lookup_columns(docs, spans, pii="coalesce({found}, array())")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate with its ``patterns``. Candidates have null ``kind``."""

    def build_mentions_expr(kind: str, pattern: str, condition: str) -> str:
        valid_matches = f"filter({find_regex_spans('text', pattern, _CONTEXT_CHARS)}, m -> {condition})"
        mention = struct_of(kind=kind, start="m.start", end="m.end", m="m")
        return f"transform({valid_matches}, m -> {mention})"

    texts = docs.filter(f"text RLIKE {quoted(_PII_MARKER)}").select(
        *aliased_columns(document=DOCUMENT_KEY, text=TEXT)
    )
    seed_exprs = [
        build_mentions_expr(quoted(kind), *rule) for kind, rule in _SEED_RULES.items()
    ]
    matches_struct = struct_of(
        seeds=f"concat({', '.join(seed_exprs)})",
        others=build_mentions_expr("string(NULL)", _CANDIDATE, _IS_CANDIDATE),
    )
    matches = texts.select(
        "document", *aliased_columns(seen=pushdown_barrier(matches_struct))
    )
    all_mentions = (
        f"concat(seen.seeds, {exclude_overlapping_spans('seen.others', 'seen.seeds')})"
    )
    mentions = matches.selectExpr("document", f"inline({all_mentions})")

    tokenize = r"regexp_extract_all(lower({}), r'\p{{L}}+|[^\s\p{{L}}0-9]', 0)".format
    mentions = with_columns(
        mentions, before=f"reverse({tokenize('m.before')})", after=tokenize("m.after")
    )
    patterns = """array_compact(array(
        get(before, 0) || ' _',
        get(before, 1) || ' ' || get(before, 0) || ' _',
        get(before, 2) || ' ' || get(before, 1) || ' ' || get(before, 0) || ' _',
        get(before, 0) || ' _ ' || get(after, 0),
        '_ ' || get(after, 0) || ' ' || get(after, 1)))"""
    return mentions.select(
        "document",
        "start",
        "end",
        "kind",
        "m.value",
        *aliased_columns(patterns=patterns),
    )


def _learn_trusted_patterns(
    mentions: DataFrame, min_confidence: float, rounds: int
) -> DataFrame:
    """Bootstrap ``(pattern, kind, confidence)``, stopping early if no new pattern is trusted."""
    edges = materialize(
        mentions.selectExpr("explode(patterns) AS pattern", "value").distinct()
    )
    pattern_counts = edges.groupBy("pattern").agg(*aliased_columns(strings="count(*)"))
    pattern_counts = materialize(
        pattern_counts.filter(
            f"strings / (strings + {_CONFIDENCE_SMOOTHING}) >= {min_confidence}"
        )
    )
    seeds = mentions.filter("kind IS NOT NULL").selectExpr(
        "value", "kind", "1D AS confidence"
    )

    evidence, n_trusted = seeds, 0
    for _ in range(max(rounds, 1)):
        labelled_values = evidence.groupBy("value", "kind").agg(
            *aliased_columns(confidence="max(confidence)")
        )
        support = edges.join(materialize(labelled_values), "value").groupBy(
            "pattern", "kind"
        )
        # Sum as decimals so the result does not depend on row order.
        support = support.agg(
            *aliased_columns(support="double(sum(CAST(confidence AS DECIMAL(7, 6))))")
        )
        scored = with_columns(
            support.join(pattern_counts, "pattern"),
            confidence=f"support / (strings + {_CONFIDENCE_SMOOTHING})",
        )
        trusted_patterns, count = materialize_with_count(
            scored.filter(f"confidence >= {min_confidence}").select(
                "pattern", "kind", "confidence"
            )
        )
        if count == n_trusted:
            break
        evidence = seeds.union(edges.join(trusted_patterns, "pattern").drop("pattern"))
        n_trusted = count
    return trusted_patterns


def _collect_pii_spans(mentions: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    span_key = ("document", "start", "end")
    candidates = mentions.filter("kind IS NULL").selectExpr(
        *span_key, "explode(patterns) AS pattern"
    )
    best_match = aliased_columns(best="max(struct(confidence, kind, pattern))")
    discovered = (
        candidates.join(trusted_patterns, "pattern").groupBy(*span_key).agg(*best_match)
    )
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .selectExpr(*span_key, "1D", "kind", "NULL")
        .distinct()
    )
    spans = discovered.select(*span_key, "best.*").union(seeds)

    kind_rank = f"array_position(array({', '.join(map(quoted, KINDS))}), kind)"
    span = "struct(start, end, kind, confidence, pattern)"
    sorted_spans = (
        f"sort_array(collect_list(struct(start, {kind_rank}, {span} AS span))).span"
    )
    return spans.groupBy("document").agg(*aliased_columns(spans=sorted_spans))
