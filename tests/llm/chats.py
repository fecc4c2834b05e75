"""Brute-force reference implementation of conversation repair for the tests."""

import re
from functools import cache

from tests.llm.corpora import sha256

ROLE_SEQUENCE_PATTERN = re.compile("(s?(ua)+)?")
ROLE_PREFIX_PATTERN = re.compile("s?(ua)*u?")
WHITESPACE = " \t\n\v\f\r"


def find_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    errors, seen = [], set()
    for role, text in turns:
        if not text.strip(WHITESPACE):
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def find_min_cost_repair(
    turns: list[tuple[str, str]], errors: list
) -> tuple[int, str, tuple]:
    """Return (cost, audit, turns) of the cheapest repair of n turns into at most 2n + 2 turns."""

    @cache
    def search(position: int, role_prefix: str) -> tuple | None:
        if (
            not ROLE_PREFIX_PATTERN.fullmatch(role_prefix)
            or len(role_prefix) > 2 * len(turns) + 2
        ):
            return None
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((4, "D", 1, []))
            if errors[position] in (None, "truncated"):
                penalty = 3 * (errors[position] == "truncated")
                text = turns[position][1]
                edits.append((penalty, "K", 1, [turns[position]]))
                edits += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        candidates = (
            [(0, "", ())]
            if position == len(turns) and ROLE_SEQUENCE_PATTERN.fullmatch(role_prefix)
            else []
        )
        for cost, edit_code, consumed, emitted in edits:
            if rest := search(
                position + consumed,
                role_prefix + "".join(role[:1] or "?" for role, _ in emitted),
            ):
                candidates.append(
                    (cost + rest[0], edit_code + rest[1], (*emitted, *rest[2]))
                )
        return min(candidates, default=None)

    return search(0, "")


def reference_repair(rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return the report (without id) and repaired turns for a conversation's (turn, role, text)."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    errors = find_turn_errors(turns)
    role_initials = [role[:1] for role, _ in turns]
    cost, audit, repaired_turns = find_min_cost_repair(turns, errors)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au")
        for a, b in zip(role_initials, role_initials[1:])
    )
    error_counts = map(errors.count, ("blank", "duplicate", "truncated"))
    return (gaps, *error_counts, invalid_transitions, cost, audit), repaired_turns


def transcript_digest(turns) -> str:
    return sha256("\n".join(f"{role}:{text}" for role, text in turns))
