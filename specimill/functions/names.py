"""SQL expressions for normalizing raw scientific names to their canonical form."""

from specimill.functions.text import null_if_empty, trimmed

# Rank markers that may appear between the words of a name.
_RANK_MARKER = r" (?:subsp|var|f)\."
_WORD_END = r"(?= |\z)"
_NAME = rf"\A\p{{L}}++{_WORD_END}(?:(?:{_RANK_MARKER})*+ \p{{Ll}}++{_WORD_END}){{0,2}}"


def source_name(scientific_name: str, genus: str, epithet: str) -> str:
    """Return a record's scientific name, falling back to its genus and epithet."""
    binomial = f"{trimmed(genus)} || coalesce(' ' || {trimmed(epithet)}, '')"
    return f"coalesce({trimmed(scientific_name)}, {binomial})"


def extract_name_part(normalized_text: str) -> str:
    """Extract the leading name from single-spaced text, or null if there is none.

    A name is one alphabetic word followed by up to two lowercase epithets. It ends at an author or
    a qualifier such as ``sp.``.
    """
    return null_if_empty(f"regexp_extract({normalized_text}, r'{_NAME}', 0)")


def first_word(name: str) -> str:
    return f"substring_index({name}, ' ', 1)"


def epithets(name: str) -> str:
    """Return the text after the first word, with its leading space; empty for one-word names."""
    return f"substr({name}, length({first_word(name)}) + 1)"


def canonical_name(name: str) -> str:
    """Capitalise the first word of an ``extract_name_part`` result and remove rank markers."""
    capitalised = f"upper(substr({name}, 1, 1)) || lower(substr({first_word(name)}, 2))"
    return f"{capitalised} || regexp_replace({epithets(name)}, r'{_RANK_MARKER}', '')"


def extract_name_remainder(normalized_text: str, name: str) -> str:
    """Return the text after the ``extract_name_part`` result (e.g. author and year), or null."""
    return null_if_empty(f"substr({normalized_text}, length({name}) + 2)")
