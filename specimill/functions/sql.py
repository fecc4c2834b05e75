"""Helpers for composing SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_output_columns(
    original: DataFrame, worked: DataFrame, /, **expressions: str
) -> DataFrame:
    """Add output columns to ``worked`` and drop intermediate columns not in ``original``."""
    output_cols = {*original.columns, *expressions}
    return with_columns(worked, **expressions).drop(
        *(c for c in worked.columns if c not in output_cols)
    )


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(text: str) -> str:
    """Escape and quote text as an SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def struct_of(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark does not eliminate common subexpressions inside array functions.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def pushdown_barrier(value: str) -> str:
    """Wrap an expression so downstream filters reference its result instead of inlining it.

    Predicate pushdown inlines a projection's expressions into the filter, which would parse the
    same value repeatedly. Spark does not push these filters below a generator.
    """
    return f"explode(array({value}))"


def midpoint(low: str, high: str) -> str:
    """Return the mean of two doubles without overflow."""
    return f"({low} / 2 + {high} / 2)"


def differing_keys(left: str, right: str) -> str:
    """Return the sorted keys whose values differ between two maps, including keys in only one."""
    keys = f"array_union(map_keys({left}), map_keys({right}))"
    return f"sort_array(filter({keys}, k -> NOT ({left}[k] <=> {right}[k])))"
