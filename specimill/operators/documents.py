"""JSON documents: building them from interpreted records, and reading them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from specimill.facets.base import BUILT_IN_FACETS, Facet, apply_facets
from specimill.functions.issues import merge_issue_codes
from specimill.functions.sql import pushdown_barrier, with_columns, struct_of

VERBATIM = "verbatim"

_TERMS_TYPE = "map<string, string>"

# The type of each top-level part of a document.
PART_TYPES = {
    "basic": """struct<basis_of_record: string, sex: string, life_stage: string,
        establishment_means: string, type_status: string, individual_count: int>""",
    "temporal": """struct<date_start: date, date_end: date, date_precision: string,
        year: int, month: int, day: int>""",
    "location": """struct<latitude: double, longitude: double, country_code: string,
        country_name: string, locality: string, uncertainty_m: double, elevation_m: double,
        depth_m: double>""",
    "taxon": """struct<match_type: string, taxon_key: bigint, accepted_key: bigint,
        accepted_name: string, rank: string, kingdom: string, phylum: string, class_name: string,
        order_name: string, family: string, genus: string>""",
    "multimedia": """struct<items: array<struct<identifier: string, type: string, format: string,
        title: string, creator: string, license: string>>>""",
    "measurements": """struct<items: array<struct<type: string, value: string, unit: string,
        value_num: double, method: string, determined_date: date>>>""",
    "verbatim": f"struct<core: {_TERMS_TYPE}, extensions: map<string, array<{_TERMS_TYPE}>>>",
    "issues": "array<string>",
}


def to_documents(
    records: DataFrame, facet_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """``(id, doc, issue_count)`` and the ``keep`` columns, from verbatim records with facets.

    A document holds ``id``, the built-in facets, the custom ones, ``verbatim`` and all the facets'
    ``issues``, in that order. Null fields are left out. The records hold ``terms`` and
    ``extensions`` as columns or, as a merge of stored inputs gives them, in a ``verbatim`` struct.
    """
    ordered = [name for name in BUILT_IN_FACETS if name in facet_names]
    ordered += [name for name in facet_names if name not in BUILT_IN_FACETS]
    fields = {name: records.schema[name].dataType.names for name in ordered}
    document = struct_of(
        id="id",
        **{
            name: struct_of(
                **{f: f"`{name}`.`{f}`" for f in fields[name] if f != "issues"}
            )
            for name in ordered
        },
        verbatim=_verbatim_part(records),
        issues="_issues",
    )
    issues = merge_issue_codes(
        f"`{name}`" for name in ordered if "issues" in fields[name]
    )
    return with_columns(records, _issues=issues).selectExpr(
        *keep,
        "id",
        f"{to_json_sql(document)} AS doc",
        "size(_issues) AS issue_count",
    )


def to_json_sql(struct: str) -> str:
    return f"to_json({struct}, map('ignoreNullFields', 'true'))"


def _verbatim_part(records: DataFrame) -> str:
    if VERBATIM not in records.columns:
        return struct_of(core="terms", extensions="extensions")
    extensions = f"{VERBATIM}.extensions"
    kinds = records.schema[VERBATIM].dataType["extensions"].dataType
    if isinstance(kinds, StructType):
        # A default record has an empty list for each row type, which a document leaves out.
        rows = {kind: f"{extensions}.{kind}" for kind in kinds.names}
        extensions = struct_of(
            **{k: f"if(size({r}) > 0, {r}, NULL)" for k, r in rows.items()}
        )
    return struct_of(core=f"{VERBATIM}.terms", extensions=extensions)


def build_documents(
    records: DataFrame,
    facets: Sequence[Facet],
    keep: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Interpret verbatim records, as ``apply_facets`` does, and turn them into documents."""
    interpreted = apply_facets(records, facets, source)
    return to_documents(interpreted, [facet.name for facet in facets], keep)


def parse_documents(
    documents: DataFrame, *parts: str, **custom_parts: str
) -> DataFrame:
    """Add top-level parts of ``doc`` as typed columns. Custom parts are given with their type."""
    types = {part: PART_TYPES[part] for part in parts} | custom_parts
    schema = ", ".join(f"{part} {kind}" for part, kind in types.items())
    parsed = with_columns(
        documents, _parts=pushdown_barrier(f"from_json(doc, '{schema}')")
    )
    return parsed.selectExpr("*", "_parts.*").drop("_parts")
