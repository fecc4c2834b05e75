"""The ``basic`` facet: record-level controlled vocabulary terms and the individual count."""

from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from specimill.functions.issues import issue_codes
from specimill.functions.sql import with_columns, with_output_columns, struct_of
from specimill.functions.text import folded, is_filled, trimmed, parse_unsigned_int
from specimill.runtime.sizing import join_lookup
from specimill.runtime.workspace import materialize
from specimill.terms import term_of

CONTROLLED_COLUMNS = (
    "basis_of_record",
    "sex",
    "life_stage",
    "establishment_means",
    "type_status",
)

# Vocabularies with up to this many spellings are inlined as map literals; larger ones are joined.
INLINE_SPELLINGS = 300

# Maps each controlled term to its concepts and their aliases. A concept's own name also matches.
STANDARD_CONCEPTS = {
    "basisOfRecord": {
        "HUMAN_OBSERVATION": [],
        "MACHINE_OBSERVATION": [],
        "PRESERVED_SPECIMEN": ["specimen"],
        "FOSSIL_SPECIMEN": ["fossil"],
        "LIVING_SPECIMEN": [],
        "MATERIAL_SAMPLE": [],
    },
    "sex": {"MALE": ["m"], "FEMALE": ["f"], "HERMAPHRODITE": []},
    "lifeStage": {"EGG": [], "LARVA": [], "JUVENILE": ["juv"], "ADULT": ["ad"]},
    "establishmentMeans": {
        "NATIVE": [],
        "INTRODUCED": [],
        "NATURALISED": ["naturalized"],
        "INVASIVE": [],
        "MANAGED": [],
    },
    "typeStatus": {
        "HOLOTYPE": [],
        "PARATYPE": [],
        "SYNTYPE": [],
        "LECTOTYPE": [],
        "NEOTYPE": [],
    },
}


def standard_vocabularies(spark: SparkSession) -> DataFrame:
    """Build the default vocabularies for callers that do not supply their own."""
    rows = [
        (term, spelling, concept)
        for term, concepts in STANDARD_CONCEPTS.items()
        for concept, aliases in concepts.items()
        for spelling in (concept, *aliases)
    ]
    return spark.createDataFrame(rows, "term string, spelling string, concept string")


def with_concepts(records: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add ``_<column>`` for each controlled column: the matching concept, or null if unmatched.

    Matching ignores case, whitespace and punctuation. Ties go to the concept that sorts first.
    """
    spellings = vocabularies.selectExpr(
        "term", f"{folded('spelling')} AS folded", "concept"
    )
    spelling_rows = spellings.take(INLINE_SPELLINGS + 1)
    if len(spelling_rows) <= INLINE_SPELLINGS:
        return records.withColumns(
            {
                f"_{c}": _lookup_concept_inline(c, spelling_rows)
                for c in CONTROLLED_COLUMNS
            }
        )
    for column in CONTROLLED_COLUMNS:
        term_spellings = spellings.filter(F.col("term") == term_of(column))
        concepts = materialize(
            term_spellings.groupBy("folded").agg(F.min("concept").alias("concept"))
        )
        records = join_lookup(
            records,
            f"_{column}",
            concepts,
            _normalize_spelling(column),
            broadcastable=False,
        )
    return records


def interpret_basic(records: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Add ``basic``, looking up controlled terms in ``vocabularies(term, spelling, concept)``.

    An invalid non-blank value yields null and an issue such as ``SEX_INVALID``.
    """
    columns = (*CONTROLLED_COLUMNS, "individual_count")
    rows = with_concepts(records, vocabularies)
    rows = with_columns(
        rows, _individual_count=parse_unsigned_int(trimmed("individual_count"))
    )
    issue_conditions = {
        f"{c.upper()}_INVALID": f"_{c} IS NULL AND {is_filled(c)}" for c in columns
    }
    facet = struct_of(
        **{c: f"_{c}" for c in columns}, issues=issue_codes(**issue_conditions)
    )
    return with_output_columns(records, rows, basic=facet)


def _normalize_spelling(column: str) -> str:
    return f"if({is_filled(column)}, {folded(column)}, NULL)"


def _lookup_concept_inline(column: str, spellings: list[Row]) -> Column:
    term_spellings = sorted(
        (row.concept, row.folded) for row in spellings if row.term == term_of(column)
    )
    concepts = {spelling: concept for concept, spelling in reversed(term_spellings)}
    if not concepts:
        return F.expr("string(NULL)")
    lookup = F.create_map(*map(F.lit, chain.from_iterable(concepts.items())))
    return F.try_element_at(lookup, F.expr(_normalize_spelling(column)))
