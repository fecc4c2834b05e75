"""The ``taxon`` facet: resolves a record's name to its accepted taxon."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from specimill.functions import names
from specimill.functions.sql import (
    with_columns,
    aliased_columns,
    with_output_columns,
    struct_of,
)
from specimill.functions.text import is_filled, collapse_whitespace, trimmed
from specimill.lookups.names import CLASSIFICATION_COLUMNS, NameLookup
from specimill.runtime.sizing import precompute_for_distinct_rows

ACCEPTED_FIELDS = ("accepted_key", "accepted_name", "rank", *CLASSIFICATION_COLUMNS)


def parse_names(records: DataFrame) -> DataFrame:
    """Add ``parsed_name`` with the source name, canonical name, word count and trailing text."""
    name_expr = names.source_name("scientific_name", "genus", "specific_epithet")
    return _with_parsed_name(records, name_expr)


def _with_parsed_name(records: DataFrame, name_expr: str) -> DataFrame:
    df = with_columns(records, _source=name_expr)
    df = with_columns(df, _spaced=collapse_whitespace("_source"))
    df = with_columns(df, _part=names.extract_name_part("_spaced"))
    canonical = names.canonical_name("_part")
    parsed = struct_of(
        source_name="_source",
        canonical_name=canonical,
        name_words=f"coalesce(array_size(split({canonical}, ' ')), 0)",
        remainder=names.extract_name_remainder("_spaced", "_part"),
    )
    return with_output_columns(records, df, parsed_name=parsed)


def interpret_taxonomy(records: DataFrame, taxonomy: NameLookup) -> DataFrame:
    """Add ``taxon`` and the ``species_key`` that reports group records by.

    Tries an exact match, then a fuzzy match allowing one typo after the genus, then falls back to
    the genus or the record's family. Synonyms resolve to their accepted taxon. If the best
    candidates resolve to different taxa, the name stays unmatched with a ``TAXON_AMBIGUOUS`` issue.

    The name columns are scanned twice. Use ``survey_names`` to collect names from another source.
    """
    return survey_names(records, taxonomy)(records)


def survey_names(
    source: DataFrame, taxonomy: NameLookup
) -> Callable[[DataFrame], DataFrame]:
    """Parse and match each distinct name in the ``source`` core rows once.

    Returns a transform equivalent to ``interpret_taxonomy`` for any subset of those rows. If the
    taxonomy can be broadcast but the distinct names cannot, it matches each record directly instead.
    """
    lookup_keys = {
        "_given": names.source_name("scientific_name", "genus", "specific_epithet"),
        "_kingdom": f"lower({trimmed('kingdom')})",
        "_family": f"lower({trimmed('family')})",
    }

    def match_names(df: DataFrame) -> DataFrame:
        parsed_df = _with_parsed_name(df, "_given")
        matched_df = taxonomy.with_match(
            parsed_df,
            "_match",
            "parsed_name.canonical_name",
            kingdom="_kingdom",
            family="_family",
        )
        return matched_df.drop("parsed_name")

    add_match = precompute_for_distinct_rows(
        match_names,
        source.select(*aliased_columns(**lookup_keys)),
        taxonomy.broadcastable,
    )
    return lambda records: _with_taxon(
        records, add_match(with_columns(records, **lookup_keys))
    )


def _with_taxon(records: DataFrame, matched_df: DataFrame) -> DataFrame:
    has_name = " OR ".join(map(is_filled, ("scientific_name", "genus", "family")))
    facet = struct_of(
        match_type="if(_match.taxon_key IS NULL, 'NONE', _match.tier)",
        taxon_key="_match.taxon_key",
        **{field: f"_match.accepted.{field}" for field in ACCEPTED_FIELDS},
        issues=f"""CASE
            WHEN _match.tier IS NULL THEN if({has_name}, array('TAXON_NONE'), array())
            WHEN _match.taxon_key IS NULL THEN array('TAXON_AMBIGUOUS')
            WHEN _match.tier = 'FUZZY' THEN array('TAXON_FUZZY')
            WHEN _match.tier = 'HIGHER_RANK' THEN array('TAXON_HIGHER_RANK')
            ELSE array()
        END""",
    )
    return with_output_columns(
        records, matched_df, taxon=facet, species_key="_match.accepted.species_key"
    )
