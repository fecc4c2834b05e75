"""SQL expressions for whitespace handling, number parsing and string normalization."""

# The no-break space is deliberately not treated as whitespace.
_WHITE_SPACE = r"' \t\r\n'"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"


def null_if_empty(cell: str) -> str:
    """Replace an empty string with null."""
    return f"if({cell} = '', NULL, {cell})"


def empty_if_null(cell: str) -> str:
    """Replace null with an empty string."""
    return f"coalesce({cell}, '')"


def trimmed(cell: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    # Trimming is expensive and rarely needed, so do a cheap check of both ends first.
    is_trimmed = f"{cell} >= '!' AND substr(CAST({cell} AS BINARY), -1) > X'20'"
    return f"if({is_trimmed}, {cell}, nullif(btrim({cell}, {_WHITE_SPACE}), ''))"


def is_filled(cell: str) -> str:
    """Check whether the value contains a non-whitespace character. Never null."""
    return f"({cell} IS NOT NULL AND ({cell} >= '!' OR btrim({cell}, {_WHITE_SPACE}) != ''))"


def collapse_whitespace(cell: str) -> str:
    return rf"regexp_replace({cell}, r'[ \t\r\n]{{2,}}|[\t\r\n]', ' ')"


def folded(cell: str) -> str:
    """Normalize a string for comparison: uppercase it and keep only letters and digits."""
    return f"regexp_replace(upper({cell}), r'[^{LETTERS_AND_DIGITS}]+', '')"


def matches_fully(cell: str, pattern: str) -> str:
    """Check whether the entire value matches a regex, ignoring surrounding whitespace."""
    return rf"{cell} RLIKE r'\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z'"


def number(cell: str) -> str:
    """Parse a finite double, or return null. Spark's cast alone would accept ``12f``."""
    # Adding zero turns -0.0 into 0.0.
    value = f"double(if({matches_fully(cell, _NUMBER)}, {cell}, NULL)) + 0D"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def parse_unsigned_int(cell: str) -> str:
    """Parse a digits-only string as an int, returning null on invalid input or overflow."""
    return f"if({matches_fully(cell, '[0-9]++')}, try_cast({cell} AS INT), NULL)"


def split_multi_value(cell: str) -> str:
    """Split a ``|``-delimited string into trimmed, non-blank values."""
    values = (
        rf"array_compact(transform(split({cell}, r'\|'), piece -> {trimmed('piece')}))"
    )
    return f"coalesce({values}, array())"
