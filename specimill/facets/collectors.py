"""The ``collectors`` facet, which also serves as an example of a custom facet."""

from pyspark.sql import functions as F

from specimill.facets.base import Facet
from specimill.functions.issues import issue_codes
from specimill.functions.sql import let, struct_of
from specimill.functions.text import split_multi_value, collapse_whitespace


def parse_collector_names(column: str) -> str:
    """Split a ``recordedBy`` value into names, collapsing whitespace and keeping duplicates."""
    return split_multi_value(collapse_whitespace(column))


def collectors_facet() -> Facet:
    """Build a facet of collectors in input order, dropping and flagging duplicates (any case)."""
    distinct_names = (
        "filter(listed, (name, i) -> array_position(lowered, lower(name)) = i + 1)"
    )
    facet = struct_of(
        names=distinct_names,
        issues=issue_codes(
            COLLECTOR_REPEATED="size(array_distinct(lowered)) < size(listed)"
        ),
    )
    with_lowercased = let("lowered", "transform(listed, name -> lower(name))", facet)
    return Facet(
        "collectors",
        F.expr(let("listed", parse_collector_names("recorded_by"), with_lowercased)),
    )
