"""Quality rules as a cascade: a text that one rule rejects is not shown to the later ones.

A trial on a sample measures what each rule costs and which texts it rejects. Rules then run in the
order of most rejections per second. The order decides how long the job takes and which rule is
named for a text that breaks several. It never decides whether a text is kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from specimill.functions.sql import aliased_columns
from specimill.llm.corpus import (
    TEXT,
    split_into_blocks,
    map_text_blocks,
    with_struct_fields,
)
from specimill.llm.measures import (
    n_capitals,
    n_digits,
    n_dup_lines,
    n_lines,
    n_repeat_words,
    n_symbols,
    n_words,
    word_chars,
)
from specimill.llm.texts import make_struct_array

Measure = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes one array of counts for each of the ``measures`` and flags bad texts."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


# After the heuristics of Rae et al., "Scaling Language Models" (2021), without those that hold
# only for English.
STANDARD_RULES = (
    Rule("too_short", (n_words,), lambda words: words < 20),
    Rule(
        "repeated_phrases",
        (n_repeat_words, n_words),
        lambda n, words: 100 * n > 30 * words,
    ),
    Rule("repeated_lines", (n_dup_lines, n_lines), lambda n, lines: 2 * n > lines),
    Rule("symbols", (n_symbols, n_words), lambda n, words: 10 * n > words),
    Rule("shouting", (n_capitals, word_chars), lambda n, chars: 5 * n > 2 * chars),
    Rule("mostly_digits", (n_digits, word_chars), lambda n, chars: 2 * n > chars),
    Rule(
        "word_length",
        (word_chars, n_words),
        lambda n, words: (n < 2 * words) | (n > 15 * words),
    ),
)


@dataclass(frozen=True)
class Trial:
    """The processor time of each measure on a sample, and the texts that each rule rejected."""

    seconds: dict[Measure, float]
    rejected: dict[Rule, np.ndarray]

    def best_order(self) -> list[Rule]:
        """Always next, the rule that rejects most of what is left for what it costs in addition.

        A measure is paid for once, and a rule gets no credit for texts that are already gone.
        """
        unpaid, left, order = dict(self.seconds), dict(self.rejected), []

        def merit(rule: Rule) -> tuple[float, float]:
            cost = sum(unpaid.get(measure, 0) for measure in rule.measures)
            return left[rule].sum() / (cost + 1e-9), -cost

        while left:
            order.append(best := max(left, key=merit))
            gone = left.pop(best)
            left = {rule: rejected & ~gone for rule, rejected in left.items()}
            unpaid = {
                key: cost for key, cost in unpaid.items() if key not in best.measures
            }
        return order


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, and ``rejected_by`` with the name of the rule that stopped a text.

    Each measure in ``report`` becomes a column too, and is worked out for rejected texts as well.
    A null text counts zero in every standard measure, so it is too short.
    """
    return apply_cascade(
        docs, profile_rules(docs, rules, sample_rows).best_order(), report
    )


def profile_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int) -> Trial:
    """Run every rule in full on about ``sample_rows`` texts from all over the corpus."""
    measures = list(
        dict.fromkeys(measure for rule in rules for measure in rule.measures)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(batch["text"]):
                values, clock = {}, [time.thread_time()]
                for measure in measures:
                    values[measure] = measure(batch["text"][block])
                    clock.append(time.thread_time())
                flags = [
                    rule.rejects(*map(values.get, rule.measures)).tolist()
                    for rule in rules
                ]
                yield pa.record_batch(
                    {
                        "seconds": pa.array([np.diff(clock)], pa.list_(pa.float64())),
                        "flags": pa.array([flags], pa.list_(pa.list_(pa.bool_()))),
                    }
                )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    # Gathered into full blocks, as the cascade will see them; timings of a few rows say little.
    sample = sample.select(*aliased_columns(text=TEXT)).repartition(
        1 + sample_rows // 500
    )
    blocks = sample.mapInArrow(
        run, "seconds array<double>, flags array<array<boolean>>"
    ).collect()
    return Trial(
        {
            measure: sum(block.seconds[n] for block in blocks)
            for n, measure in enumerate(measures)
        },
        {
            rule: np.array([flag for block in blocks for flag in block.flags[n]], bool)
            for n, rule in enumerate(rules)
        },
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """As ``judge_quality``, with the rules in the order given."""

    def run(texts: pa.Array) -> pa.Array:
        values = {measure: measure(texts) for measure in report}
        reported = {measure.__name__: counts for measure, counts in values.items()}
        stopped_at = np.full(len(texts), len(rules))
        left = np.arange(len(texts))
        for number, rule in enumerate(rules):
            if not len(left):
                break
            values |= {
                measure: measure(texts) for measure in set(rule.measures) - set(values)
            }
            rejected = rule.rejects(*map(values.get, rule.measures))
            if rejected.any():
                stopped_at[left[rejected]] = number
                left, texts = left[~rejected], texts.filter(~rejected)
                values = {
                    measure: counts[~rejected] for measure, counts in values.items()
                }
        names = pa.array([*(rule.name for rule in rules), None], pa.string())
        return make_struct_array(
            **reported,
            kept=stopped_at == len(rules),
            rejected_by=names.take(stopped_at),
        )

    counts = "".join(f"{measure.__name__} bigint, " for measure in report)
    return with_struct_fields(
        docs, map_text_blocks(run, f"{counts}kept boolean, rejected_by string")
    )
