"""The ``measurements`` facet: a record's measurements and facts, with parsed numbers and dates.

Rows missing a type or a value are dropped. Non-numeric values are valid facts, and units are never
converted.
"""

from pyspark.sql import DataFrame

from specimill.facets.items import build_item_listing
from specimill.functions.dates import validate_date_span, parse_date_span
from specimill.functions.sql import pushdown_barrier, with_columns, let, struct_of
from specimill.functions.text import is_filled, number, trimmed
from specimill.operators.ordered import OrderedGroups
from specimill.operators.verbatim import term_struct
from specimill.terms import EXTENSION_COLUMNS, MEASUREMENT, term_of

_INCOMPLETE = "MEASUREMENT_INCOMPLETE"
_DATE_INVALID = "MEASUREMENT_DATE_INVALID"
_COLUMNS = EXTENSION_COLUMNS[MEASUREMENT]


def interpret_measurements(records: DataFrame) -> DataFrame:
    """Add ``measurements`` to verbatim records, preserving the order of the extension rows."""
    parsed_row = let(
        "span",
        parse_date_span("tidy.determined_date"),
        _parse_measurement("tidy", "span"),
    )
    trimmed_rows = f"transform(extensions['{MEASUREMENT}'], r -> {_trim_cells('r')})"
    facet = struct_of(
        items="array_compact(readings.item)",
        issues="sort_array(array_compact(array_distinct(readings.issue)))",
    )
    parsed_rows = f"coalesce(transform({trimmed_rows}, tidy -> {parsed_row}), array())"
    return with_columns(records, measurements=let("readings", parsed_rows, facet))


def measurement_rows(measurements: DataFrame) -> DataFrame:
    """Parse measurements into flat ``(id, cells, item, issue)`` rows, skipping those with no id."""
    rows = measurements.filter(is_filled("coreid"))
    rows = rows.selectExpr("coreid AS id", f"{term_struct(_COLUMNS)} AS cells")
    rows = with_columns(rows, tidy=pushdown_barrier(_trim_cells("cells")))
    rows = with_columns(rows, span=parse_date_span("tidy.determined_date"))
    return with_columns(rows, read=_parse_measurement("tidy", "span")).selectExpr(
        "id", "cells", "read.*"
    )


def list_measurements(records: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return one row per measurement item of each record. See ``build_item_listing``."""
    record_groups = OrderedGroups.measured_on(
        measurements.selectExpr("coreid AS id"), ["id"]
    )
    rows = measurement_rows(measurements)
    return build_item_listing(
        records, rows, record_groups, ["cells"], [_INCOMPLETE, _DATE_INVALID]
    )


def _trim_cells(raw_row: str) -> str:
    """Build a struct of trimmed ``type``, ``value``, ``unit``, ``method``, ``determined_date``."""
    return struct_of(
        **{
            c.removeprefix("measurement_"): trimmed(f"{raw_row}['{term_of(c)}']")
            for c in _COLUMNS
        }
    )


def _parse_measurement(trimmed_row: str, date_span: str) -> str:
    start_date = f"{validate_date_span(date_span)}.date_start"
    is_complete = (
        f"({trimmed_row}.type IS NOT NULL AND {trimmed_row}.value IS NOT NULL)"
    )
    item = struct_of(
        type=f"{trimmed_row}.type",
        value=f"{trimmed_row}.value",
        unit=f"{trimmed_row}.unit",
        value_num=number(f"{trimmed_row}.value"),
        method=f"{trimmed_row}.method",
        determined_date=start_date,
    )
    issue = f"""CASE
        WHEN NOT {is_complete} THEN '{_INCOMPLETE}'
        WHEN {trimmed_row}.determined_date IS NOT NULL AND {start_date} IS NULL THEN '{_DATE_INVALID}'
    END"""
    return struct_of(item=f"if({is_complete}, {item}, NULL)", issue=issue)
