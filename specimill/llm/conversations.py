"""Repair chat logs so that user and assistant turns alternate, with an audit trail of edits.

Each turn remains a separate row, so even a skewed conversation holding a third of all turns is
numbered, validated and rewritten across many tasks. Only one letter per turn is collected for each
conversation, and the ``dialogue`` automaton uses about a dozen bytes per turn of the longest one.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns
from specimill.llm import arrays
from specimill.llm.corpus import TEXT
from specimill.llm.dialogue import UNUSABLE, EditCosts, SuffixAutomaton
from specimill.llm.texts import to_byte_buffer
from specimill.operators.ordered import OrderedGroups
from specimill.runtime.tasks import chunks, map_rows
from specimill.runtime.workspace import materialize, scratch

FAULTS = ("blank", "duplicate", "truncated")

# Null-safe join key. Its type exactly matches the materialized key, so joins do not add a cast.
_CONVERSATION_KEY = "CAST(struct(conv_id) AS STRUCT<conv_id: BIGINT>)"

_TEXT_FAULT = r"""CASE WHEN text NOT RLIKE r'[^ \t-\r]' THEN 'blank'
    WHEN text NOT RLIKE r'[.!?][ \t-\r]*+\z' THEN 'truncated' END"""

# Number of turns per chunk in the first stage of signature aggregation.
_STRETCH_TURNS = 4096
_EDIT_STEPS_SCHEMA = (
    "conv_id bigint, turn bigint, edit string, source bigint, fitting_role string"
)


@dataclass(frozen=True)
class RepairResult:
    """The report and repaired turns returned by ``repair_conversations``.

    ``report`` has one row per conversation: ``conv_id``; ``gaps``, the count of missing turn
    numbers between the minimum and maximum; counts of ``blank``, ``duplicate`` and ``truncated``
    turns; ``illegal``, the count of role transitions other than system-user, user-assistant or
    assistant-user; the repair ``cost``; and ``audit``, the edit sequence with one letter per edit:
    Keep, Rerole, Delete or Insert.

    ``turns`` holds the repaired conversations: ``conv_id``, zero-based ``turn``, ``role``,
    ``text``, the ``edit`` that produced the turn, and ``source_turn`` (null for inserted turns).
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair each conversation in ``turns(conv_id, turn, role, text)`` at minimum edit cost.

    A valid conversation is empty or has an optional system turn followed by user-assistant pairs.
    Roles are matched by first letter. Cost ties are broken by the smallest audit string in ASCII
    order. Each turn gets the first matching fault: blank if it contains only whitespace, duplicate
    if an earlier turn has the same role and text, or truncated if it does not end in one of
    ``.!?``. Blank and duplicate turns are always deleted, and inserted turns have empty text.

    Turns are ordered by number (nulls first), then role, then text, so a repeated row counts as a
    duplicate. Null roles and texts are treated as empty strings, and rows with a null ``conv_id``
    form one conversation. Texts are read in full. Other columns are dropped, and empty input
    produces empty DataFrames.
    """
    message_columns = aliased_columns(
        role="coalesce(make_valid_utf8(role), '')", text=TEXT
    )
    normalized = turns.select(
        *aliased_columns(conv_id="bigint(conv_id)", turn="bigint(turn)"),
        *message_columns,
    )
    with scratch(turns.sparkSession) as persist:
        conversations = OrderedGroups.measured_on(normalized, ["conv_id"])
        numbered = persist(_number_turns(normalized, conversations), "turns")
        summaries = materialize(
            _summarize_conversations(_flag_duplicates(numbered)), "summaries"
        )
        edit_plans = materialize(_find_min_cost_edits(summaries, costs), "plans")
        report_columns = (
            "conversation.conv_id",
            "gaps",
            *FAULTS,
            "illegal",
            "cost",
            "audit",
        )
        report = persist(
            summaries.join(edit_plans, "backwards").select(*report_columns), "repairs"
        )
    return RepairResult(
        report, _apply_edits(numbered, report, any_hot=conversations.sliced)
    )


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Return the ``sha256`` of the newline-separated ``role:text`` lines for each ``conv_id``.

    Hashing is sequential, so each conversation is streamed through a single task.
    """
    lines = turns.select(
        "conv_id", "turn", *aliased_columns(line=r"binary('\n' || role || ':' || text)")
    )
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.mapInArrow(_compute_digests, "conv_id bigint, sha256 string")


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_buffers(buffers: Iterator[np.ndarray]) -> str:
        hasher = hashlib.sha256(next(buffers)[1:])
        for buffer in buffers:
            hasher.update(buffer)
        return hasher.hexdigest()

    conversations = groupby(_iter_transcript_chunks(batches), itemgetter(0))
    digest_rows = (
        (conv_id, hash_buffers(map(itemgetter(1), group)))
        for conv_id, group in conversations
    )
    for chunk in chunks(digest_rows, _STRETCH_TURNS):
        ids, digests = zip(*chunk)
        yield pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "sha256": digests})


def _iter_transcript_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each ``conv_id`` in a batch with a zero-copy view of its contiguous lines."""
    for batch in filter(len, batches):
        ids, (data, offsets) = batch["conv_id"], to_byte_buffer(batch["line"])
        starts = arrays.run_offsets(
            np.asarray(ids.fill_null(0)), np.asarray(ids.is_null())
        )
        spans = pairwise(offsets[starts].tolist())
        yield from zip(
            ids.take(starts[:-1]).to_pylist(), (data[start:end] for start, end in spans)
        )


def _number_turns(turns: DataFrame, conversations: OrderedGroups) -> DataFrame:
    """Return turns with a one-based ``position``, role and text hash (``said``) and ``fault``."""
    numbered = conversations.running_sums(turns, ["turn", "role", "text"], position="1")
    content_hash = "unhex(sha2(length(role) || ':' || role || text, 256))"
    derived_columns = aliased_columns(
        conversation=_CONVERSATION_KEY, said=content_hash, fault=_TEXT_FAULT
    )
    return numbered.select("position", "turn", "role", "text", *derived_columns)


def _flag_duplicates(numbered: DataFrame) -> DataFrame:
    by_content = numbered.groupBy("conversation", "said")
    duplicates = by_content.agg(
        *aliased_columns(first="min(position)", times="count(*)")
    ).filter("times > 1")
    joined = numbered.join(
        materialize(duplicates, "repeats"), ["conversation", "said"], "left"
    )
    is_duplicate = "position > first AND NOT fault <=> 'blank'"
    return with_columns(joined, fault=f"if({is_duplicate}, 'duplicate', fault)")


def _summarize_conversations(flagged: DataFrame) -> DataFrame:
    """Aggregate fault counts and the reversed signature (``backwards``) per conversation."""

    def concat_ordered(order_by: str, value_column: str) -> str:
        return f"array_join(sort_array(collect_list(struct({order_by}, {value_column}))).{value_column}, '')"

    turns = with_columns(
        flagged, initials="if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    )
    signature_expr = f"""CASE WHEN fault IS NULL THEN initials
        WHEN fault = 'truncated' THEN upper(initials) ELSE '{UNUSABLE}' END"""
    turns = with_columns(
        turns, signature=signature_expr, stretch=f"position DIV {_STRETCH_TURNS}"
    )
    chunk_summaries = turns.groupBy("conversation", "stretch").agg(
        *aliased_columns(
            **{
                column: concat_ordered("position", column)
                for column in ("initials", "signature")
            }
        ),
        *aliased_columns(**{fault: f"count_if(fault = '{fault}')" for fault in FAULTS}),
        *aliased_columns(
            lowest="min(turn)", highest="max(turn)", numbers="size(collect_set(turn))"
        ),
    )
    # Only a chunk's minimum and maximum turn numbers can also appear in another chunk.
    boundary_count = "size(array_union(collect_set(lowest), collect_set(highest)))"
    distinct_count = f"sum(greatest(numbers - 2, 0)) + {boundary_count}"
    span = "CAST(max(highest) AS DECIMAL(20)) - min(lowest) + 1"
    valid_transition_pattern = "'s(?=u)|u(?=a)|a(?=u)'"
    unmatched_roles = f"regexp_replace({concat_ordered('stretch', 'initials')}, {valid_transition_pattern}, '')"
    return chunk_summaries.groupBy("conversation").agg(
        *aliased_columns(
            gaps=f"bigint(least(coalesce({span} - ({distinct_count}), 0), {2**63 - 1}))"
        ),
        *aliased_columns(**{fault: f"sum({fault})" for fault in FAULTS}),
        *aliased_columns(illegal=f"length({unmatched_roles}) - 1L"),
        *aliased_columns(
            backwards=f"reverse({concat_ordered('stretch', 'signature')})"
        ),
    )


def _find_min_cost_edits(summaries: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the minimum ``cost`` and its ``audit`` for each distinct signature.

    Range partitioning the reversed signatures gives each task its own branches of the automaton.
    Only nodes on the path to a partition boundary are solved by more than one task.
    """
    signatures = (
        summaries.select("backwards").distinct().repartitionByRange("backwards")
    )
    return map_rows(
        signatures.sortWithinPartitions("backwards"),
        partial(_solve_signatures, costs=costs),
        "backwards string, cost bigint, audit string",
    )


def _solve_signatures(signatures: Iterator[dict], costs: EditCosts) -> Iterator[dict]:
    automaton = SuffixAutomaton(costs)
    for row in signatures:
        cost, audit = automaton.solve(row["backwards"])
        yield row | {"cost": cost, "audit": audit}


def _apply_edits(numbered: DataFrame, report: DataFrame, any_hot: bool) -> DataFrame:
    """Apply the edits in each audit by sorting every step directly after its source turn.

    Without hot keys, rows are partitioned by conversation alone, so downstream per-conversation
    operations do not shuffle the texts again.
    """
    steps = report.select("conv_id", "audit").mapInArrow(
        _expand_edit_steps, _EDIT_STEPS_SCHEMA
    )
    source_keys = aliased_columns(conv_id="conversation.conv_id", source="position")
    sources = numbered.select(
        *source_keys, *aliased_columns(old="struct(turn, role, text)")
    )
    partition_keys = "conv_id, source" if any_hot else "conv_id"
    lag_expr = f"lag(old) OVER (PARTITION BY {partition_keys} ORDER BY source, edit NULLS FIRST)"
    combined = with_columns(
        steps.unionByName(sources, allowMissingColumns=True), old=lag_expr
    )
    message_columns = aliased_columns(
        role="if(edit = 'K', old.role, fitting_role)", text="coalesce(old.text, '')"
    )
    return combined.filter("edit IS NOT NULL").select(
        "conv_id",
        "turn",
        *message_columns,
        "edit",
        *aliased_columns(source_turn="old.turn"),
    )


def _expand_edit_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand audits into one row per output turn. ``source`` is negative for inserted turns."""
    roles = pa.array(["user", "assistant"])
    for batch in batches:
        edits, offsets = to_byte_buffer(batch["audit"])
        consumed, emitted = (
            arrays.sizes_to_offsets(edits != ord(edit)) for edit in "ID"
        )
        for start in range(0, len(edits), 16 * _STRETCH_TURNS):
            edit_idx = start + np.flatnonzero(
                edits[start : start + 16 * _STRETCH_TURNS] != ord("D")
            )
            row_idx = np.searchsorted(offsets, edit_idx, "right") - 1
            turn = emitted[edit_idx] - emitted[offsets[row_idx]]
            source = consumed[edit_idx + 1] - consumed[offsets[row_idx]]
            columns = {
                "conv_id": batch["conv_id"].take(row_idx),
                "turn": turn,
                "edit": pa.array(edits[edit_idx].view("S1")).cast(pa.string()),
                "source": np.where(edits[edit_idx] == ord("I"), -1 - turn, source),
                # A valid conversation ends with an assistant turn.
                "fitting_role": roles.take(
                    (emitted[offsets[row_idx + 1]] - emitted[edit_idx]) % 2
                ),
            }
            yield pa.record_batch(columns)
