"""SQL expressions for parsing publisher dates: a year, month, day or a range of these."""

from specimill.functions.sql import struct_of
from specimill.functions.text import matches_fully

_YEAR = "(?!0000)[0-9]{4}"
_PART = "[0-9]{1,2}"
_DAY = f"{_YEAR}-{_PART}-{_PART}(?:[T ][0-9][^/]*)?"
_PERIOD = f"(?:{_DAY}|{_YEAR}(?:-{_PART})?)"
_SPAN = rf"\A(?:{_PERIOD}(?:/{_PERIOD})?|{_DAY}/{_PART})\z"


def parse_date_span(text: str) -> str:
    """Parse trimmed text into ``struct(date_start, date_end, date_precision)``, bounds inclusive.

    Returns null for unrecognized formats; ``validate_date_span`` does the remaining checks. Time of
    day is ignored: Spark's cast to date keeps the day as written, regardless of the UTC offset.
    """
    start_text = f"substring_index({text}, '/', 1)"
    end_text = f"substring_index({text}, '/', -1)"
    start = f"try_cast({start_text} AS DATE)"
    same_month_end = (
        f"try_cast(substring_index({text}, '-', 2) || '-' || {end_text} AS DATE)"
    )
    end = f"if(length({end_text}) <= length('dd'), {same_month_end}, {_last_day(end_text)})"
    precision = f"if(contains({text}, '/'), 'RANGE', {_precision(text)})"
    span = struct_of(date_start=start, date_end=end, date_precision=precision)
    return f"if({text} RLIKE r'{_SPAN}', {span}, NULL)"


def validate_date_span(span: str) -> str:
    """Return a ``parse_date_span`` result if both dates are valid and in order, otherwise null."""
    return f"if({span}.date_start <= {span}.date_end, {span}, NULL)"


def format_period(year: str, month: str, day: str) -> str:
    """Join trimmed year, month and day with hyphens; null if they contain non-digits or a gap."""
    has_no_gaps = f"{year} IS NOT NULL AND ({month} IS NOT NULL OR {day} IS NULL)"
    digits_only = matches_fully(f"concat_ws('', {year}, {month}, {day})", "[0-9]++")
    return f"if({has_no_gaps} AND {digits_only}, concat_ws('-', {year}, {month}, {day}), NULL)"


def span_fields(span: str) -> dict[str, str]:
    """Return a span's fields plus year, month and day, each null if the span covers several."""
    start = f"{span}.date_start"
    end = f"{span}.date_end"
    return {
        "date_start": start,
        "date_end": end,
        "date_precision": f"{span}.date_precision",
        "year": f"if(year({start}) = year({end}), year({start}), NULL)",
        "month": f"if(last_day({start}) = last_day({end}), month({start}), NULL)",
        "day": f"if({start} = {end}, day({start}), NULL)",
    }


def _last_day(period: str) -> str:
    month = f"if(length({period}) = length('yyyy'), {period} || '-12', {period})"
    is_day = f"length({period}) > length('yyyy-MM')"
    return (
        f"if({is_day}, try_cast({period} AS DATE), last_day(try_cast({month} AS DATE)))"
    )


def _precision(period: str) -> str:
    return f"""CASE
        WHEN length({period}) > length('yyyy-MM') THEN 'DAY'
        WHEN length({period}) > length('yyyy') THEN 'MONTH'
        ELSE 'YEAR'
    END"""
