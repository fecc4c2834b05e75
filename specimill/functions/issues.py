"""Data quality issue codes, which facets use to flag values that could not be used as is."""

from collections.abc import Iterable

_EMPTY_ISSUES = "CAST(array() AS ARRAY<STRING>)"


def issue_codes(**conditions: str) -> str:
    """Return a sorted array of the codes whose condition is true. Never null.

    ``array_compact`` also breaks whole-stage code generation. This is desirable: several facets in
    one codegen stage would generate code too large for the JVM to compile.
    """
    code_exprs = ", ".join(
        f"if({conditions[code]}, '{code}', NULL)" for code in sorted(conditions)
    )
    return f"array_compact(array({code_exprs}))"


def merge_issue_codes(facets: Iterable[str]) -> str:
    """Merge the issue codes of several facets into a sorted, deduplicated array."""
    arrays = ", ".join(f"coalesce({facet}.issues, {_EMPTY_ISSUES})" for facet in facets)
    return f"sort_array(array_distinct(concat({arrays})))" if arrays else _EMPTY_ISSUES


def format_issue_codes(codes: str) -> str:
    """Format an array of codes as a comma-separated column named ``issues``."""
    return f"array_join({codes}, ',') AS issues"
