"""The ``multimedia`` facet: a record's validated, classified and deduplicated media files.

Candidates are the record's Multimedia rows, followed by the URLs in its ``associatedMedia``. The
first candidate per URL is kept. Those without a valid URL are dropped with ``MEDIA_URL_INVALID``.
"""

from pyspark.sql import DataFrame

from specimill.facets.items import build_item_listing
from specimill.functions.issues import issue_codes
from specimill.functions.links import (
    infer_mime_type,
    is_valid_url,
    classify_media_format,
)
from specimill.functions.sql import with_columns, let, aliased_columns, struct_of
from specimill.functions.text import is_filled, split_multi_value, trimmed
from specimill.operators.ordered import OrderedGroups
from specimill.operators.verbatim import term_struct
from specimill.terms import EXTENSION_COLUMNS, MULTIMEDIA, term_of

_INVALID = "MEDIA_URL_INVALID"
_TERMS = [term_of(column) for column in EXTENSION_COLUMNS[MULTIMEDIA]]


def interpret_multimedia(records: DataFrame) -> DataFrame:
    """Add ``multimedia`` to verbatim records. Items are sorted by URL."""
    raw_row = struct_of(**{term: f"r['{term}']" for term in _TERMS})
    extension_candidate = struct_of(
        link=trimmed("r['identifier']"), listed="false", cells=raw_row
    )
    associated_candidate = struct_of(link="link", listed="true", cells="NULL")
    candidates = f"""sort_array(concat(
        coalesce(transform(extensions['{MULTIMEDIA}'], r -> {extension_candidate}), array()),
        transform({split_multi_value("associated_media")}, link -> {associated_candidate})
    ))"""
    deduplicated = "filter(valid, (c, i) -> i = 0 OR c.link != valid[i - 1].link)"
    facet = struct_of(
        items=f"transform({deduplicated}, c -> {_item('c.link', 'c.cells')})",
        issues=issue_codes(**{_INVALID: "size(valid) < size(candidates)"}),
    )
    validated = let(
        "valid", f"filter(candidates, c -> {is_valid_url('c.link')})", facet
    )
    return with_columns(records, multimedia=let("candidates", candidates, validated))


def parse_media_rows(records: DataFrame, multimedia: DataFrame) -> DataFrame:
    """Parse media into flat ``(id, link, item, issue)`` rows, one per id and distinct URL.

    Extension rows with no matching id in ``records`` are still included.
    """
    extension_candidates = multimedia.filter(is_filled("coreid")).selectExpr(
        "coreid AS id",
        f"{trimmed('media_identifier')} AS link",
        f"{term_struct(EXTENSION_COLUMNS[MULTIMEDIA])} AS cells",
    )
    associated_candidates = records.selectExpr(
        "id", f"explode({split_multi_value('associated_media')}) AS link"
    )
    candidates = extension_candidates.unionByName(
        associated_candidates, allowMissingColumns=True
    )
    deduplicated = candidates.groupBy("id", "link").agg(
        *aliased_columns(cells="min(cells)")
    )
    return deduplicated.selectExpr(
        "id",
        "link",
        f"if({is_valid_url('link')}, {_item('link', 'cells')}, NULL) AS item",
        f"if({is_valid_url('link')}, NULL, '{_INVALID}') AS issue",
    )


def list_media(records: DataFrame, multimedia: DataFrame) -> DataFrame:
    """Return one row per media item of each record. See ``build_item_listing``."""
    record_groups = OrderedGroups.measured_on(
        multimedia.selectExpr("coreid AS id"), ["id"]
    )
    return build_item_listing(
        records,
        parse_media_rows(records, multimedia),
        record_groups,
        ["link"],
        [_INVALID],
    )


def _item(url: str, raw_row: str) -> str:
    media_format = (
        f"coalesce(lower({trimmed(f'{raw_row}.format')}), {infer_mime_type(url)})"
    )
    metadata = {
        term: trimmed(f"{raw_row}.{term}") for term in ("title", "creator", "license")
    }
    item = struct_of(
        identifier=url,
        type=classify_media_format("known_format"),
        format="known_format",
        **metadata,
    )
    return let("known_format", media_format, item)
