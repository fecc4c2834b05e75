"""Test conversation repair against an exhaustive search. All turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pyarrow as pa
import pytest

from specimill.llm.conversations import repair_conversations, hash_transcripts
from specimill.llm.dialogue import EditCosts, SuffixAutomaton
from specimill.runtime.workspace import materialize
from tests.llm.chats import (
    ROLE_SEQUENCE_PATTERN,
    find_min_cost_repair,
    reference_repair,
    transcript_digest,
)
from tests.llm.corpora import to_multiset
from tests.shuffles import create_large_scale_session, find_skewed_shuffles

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
TEXTS = ["Yes.", "No!", "Why? \t\v", "Well", "é. ", "a.\nb", "", " \r\n\f", None]


def create_turns_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def generate_edge_case_turns() -> list[tuple]:
    rng, rows = random.Random(1), []
    for conv_id in [*range(-5, 250), None]:
        for _ in range(rng.randint(1, 9)):
            text = rng.choice([*TEXTS, *[f"Line {rng.random()}."] * 12])
            turn = rng.choice([None, *range(-2, 14)])
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [2]
            )
    rows += [(300, n // 2, rng.choice(ROLES), f"Line {n % 50}.") for n in range(60)]
    return rows + [
        (301, 0, "user", "long " * 200_000 + "."),
        (301, 1, "assistant", " " * 200_000),
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_report_turns_and_digests_match_exhaustive_search(request, session):
    rows = generate_edge_case_turns()
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }

    colliding_columns = (
        f"'mine' AS `{name}`"
        for name in ("position", "fault", "AUDIT", "_slice", "a.b")
    )
    turns_df = create_turns_df(request.getfixturevalue(session), rows).selectExpr(
        "*", *colliding_columns
    )
    repair = repair_conversations(turns_df)
    assert to_multiset(repair.report) == to_multiset(
        (c, *report) for c, (report, _) in expected.items()
    )
    assert to_multiset(repair.turns.select(SCHEMA.names)) == to_multiset(
        (c, index, *turn)
        for c, (_, repaired_turns) in expected.items()
        for index, turn in enumerate(repaired_turns)
    )
    assert to_multiset(hash_transcripts(repair.turns)) == to_multiset(
        (c, transcript_digest(repaired_turns))
        for c, (_, repaired_turns) in expected.items()
        if repaired_turns
    )


def test_repairs_worked_example_and_handles_empty_input(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "user", "Bye."),
        (1, 3, "user", "Bye."),
        (1, 7, "user", "Goodbye!"),
        (2, -(2**63), "user", "First."),
        (2, 2**63 - 1, "assistant", "Last."),
    ]
    repair = repair_conversations(create_turns_df(spark, rows))
    assert to_multiset(repair.report) == to_multiset(
        [(1, 4, 0, 1, 0, 3, 10, "KIKKDR"), (2, 2**63 - 1, 0, 0, 0, 0, 0, "KK")]
    )
    assert sorted(
        map(tuple, repair.turns.filter("conv_id = 1").drop("conv_id").collect())
    ) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "", "I", None),
        (2, "assistant", "Hello.", "K", 2),
        (3, "user", "Bye.", "K", 3),
        (4, "assistant", "Goodbye!", "R", 7),
    ]
    empty_repair = repair_conversations(create_turns_df(spark, []))
    assert (
        empty_repair.report.collect()
        == hash_transcripts(empty_repair.turns).collect()
        == []
    )


def test_rewriting_and_hashing_share_one_shuffle(spark, capsys):
    repair = repair_conversations(
        create_turns_df(spark, [(n, 0, "user", "Hello.") for n in range(9)])
    )
    digests_df = hash_transcripts(repair.turns)
    assert len(digests_df.collect()) == 9
    digests_df.explain()
    executed_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert executed_plan.count("Exchange") == 1 and "Join" not in executed_plan


def test_short_signatures_are_solved_optimally_and_each_suffix_only_once():
    error_by_symbol = {
        "s": None,
        "u": None,
        "a": None,
        "o": None,
        "U": "truncated",
        "A": "truncated",
    }
    error_by_symbol |= {"S": "truncated", "x": "blank"}
    reversed_signatures = sorted(
        "".join(symbols)
        for n in range(5)
        for symbols in product(error_by_symbol, repeat=n)
    )
    automaton = SuffixAutomaton(EditCosts())
    for signature in reversed_signatures:
        turns = [(symbol.lower(), "") for symbol in signature[::-1]]
        assert (
            automaton.solve(signature)
            == find_min_cost_repair(
                turns, [error_by_symbol[x] for x in signature[::-1]]
            )[:2]
        )
    assert automaton.nodes_solved == len(reversed_signatures)


def test_long_signatures_reuse_solutions_and_are_solved_optimally():
    error_by_symbol = (
        dict.fromkeys("suao") | dict.fromkeys("SUAO", "truncated") | {"x": "blank"}
    )
    rng = random.Random(2)
    automaton = SuffixAutomaton(EditCosts())
    automaton.solve("".join(rng.choices(list(error_by_symbol), k=300_000)))
    assert automaton.nodes_solved == 300_001 and automaton.solutions < 300
    for signature in sorted(
        "".join(rng.choices(list(error_by_symbol), k=25)) for _ in range(40)
    ):
        turns = [(symbol.lower(), "") for symbol in signature[::-1]]
        assert (
            automaton.solve(signature)
            == find_min_cost_repair(
                turns, [error_by_symbol[x] for x in signature[::-1]]
            )[:2]
        )


def test_digests_span_arrow_batches_and_distinguish_null_id_from_zero(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    turn_counts = {None: 3, 0: 30, 1: 1, 2: 8}
    conversations = {
        c: [(ROLES[n % 2], "\né" * (n % 3)) for n in range(turn_counts[c])]
        for c in turn_counts
    }
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    assert to_multiset(
        hash_transcripts(create_turns_df(session, rows[::-1]))
    ) == to_multiset(
        (c, transcript_digest(turns)) for c, turns in conversations.items()
    )


def test_edit_costs_are_configurable_and_validated():
    assert SuffixAutomaton(EditCosts()).solve("u") == (3, "KI")
    assert SuffixAutomaton(EditCosts(insert=5)).solve("u") == (4, "D")
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_large_conversation_does_not_cause_shuffle_skew(spark, monkeypatch):
    monkeypatch.setattr("specimill.llm.conversations._STRETCH_TURNS", 64)
    rows = [(n // 2 + 1, n % 2, ROLES[n % 2], f"Line {n}.") for n in range(2400)]
    rows += [(0, n - n % 3, ROLES[n % 2], f"Line {min(n, 200)}.") for n in range(1200)]
    turns_df = materialize(
        create_turns_df(create_large_scale_session(spark), rows).repartition(8)
    )
    repairs = []

    def run_repair():
        repairs.append(repair_conversations(turns_df))
        return repairs[0].turns

    assert find_skewed_shuffles(run_repair) == []
    report = repairs[0].report.filter("conv_id = 0").first()
    assert (report.gaps, report.duplicate) == (798, 998)
    assert len(re.sub("I", "", report.audit)) == 1200
    repaired_turns = repairs[0].turns.filter("conv_id = 0").sort("turn").collect()
    assert [row.turn for row in repaired_turns] == list(
        range(len(re.sub("D", "", report.audit)))
    )
    assert ROLE_SEQUENCE_PATTERN.fullmatch(
        "".join(row.role[0] for row in repaired_turns)
    )
