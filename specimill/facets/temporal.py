"""The ``temporal`` facet: the date span of a record's event."""

from datetime import date

from pyspark.sql import DataFrame

from specimill.functions.dates import (
    format_period,
    validate_date_span,
    span_fields,
    parse_date_span,
)
from specimill.functions.issues import issue_codes
from specimill.functions.sql import with_columns, with_output_columns, struct_of
from specimill.functions.text import trimmed, parse_unsigned_int

EARLIEST_LIKELY_DATE = date(1600, 1, 1)

_DATE_PARTS = ("year", "month", "day")


def with_date_span(df: DataFrame, column: str, text: str) -> DataFrame:
    """Add a date span column parsed from trimmed text, with null for invalid input."""
    return with_columns(
        with_columns(df, **{column: parse_date_span(text)}),
        **{column: validate_date_span(column)},
    )


def interpret_temporal(
    records: DataFrame, min_date: date = EARLIEST_LIKELY_DATE, max_date: date = date.max
) -> DataFrame:
    """Add ``temporal`` from the event date, falling back to the year, month and day terms.

    ``DATE_INVALID`` flags unparseable terms, ``DATE_MISMATCH`` a year, month or day that conflicts
    with the event date, and ``DATE_UNLIKELY`` an out-of-bounds date, which is still kept.
    The current time is never used, so reruns are deterministic.
    """
    df = with_columns(
        records,
        **{f"_{part}": trimmed(f"event_{part}") for part in ("date", *_DATE_PARTS)},
    )
    df = with_date_span(df, "_event", "_date")
    period = f"if(_event IS NULL, {format_period('_year', '_month', '_day')}, NULL)"
    df = with_date_span(with_columns(df, _period=period), "_span", "_period")
    df = with_columns(df, _span="coalesce(_event, _span)")

    fields = span_fields("_span")
    has_mismatch = " OR ".join(
        f"(_{part} IS NOT NULL AND {fields[part]} != coalesce({parse_unsigned_int(f'_{part}')}, 0))"
        for part in _DATE_PARTS
    )
    issues = issue_codes(
        DATE_INVALID="""(_event IS NULL AND _date IS NOT NULL)
            OR (_span IS NULL AND coalesce(_year, _month, _day) IS NOT NULL)""",
        DATE_MISMATCH=f"_event IS NOT NULL AND ({has_mismatch})",
        DATE_UNLIKELY=f"_span.date_start < DATE '{min_date}' OR _span.date_end > DATE '{max_date}'",
    )
    return with_output_columns(records, df, temporal=struct_of(**fields, issues=issues))
