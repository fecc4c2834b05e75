"""Publish a copy of an index with the locations of sensitive species redacted."""

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, let, with_output_columns, struct_of
from specimill.lookups.names import SPECIES_KEY_SQL
from specimill.operators.documents import PART_TYPES, to_json_sql
from specimill.plans.archive_to_index import Destination
from specimill.runtime.sizing import fits_broadcast, join_lookup
from specimill.runtime.workspace import materialize, scratch
from specimill.sinks.batches import BatchLimits

# Core terms that can reveal a location, in addition to all terms ending in "InMeters".
_SENSITIVE_TERMS = (
    "decimalLatitude",
    "decimalLongitude",
    "locality",
    "occurrenceRemarks",
)


def publish_protected(
    documents: DataFrame,
    sensitive_species: DataFrame,
    backbone: DataFrame,
    destination: Destination,
    index_name: str,
    grid_degrees: float = 0.25,
    limits: BatchLimits | None = None,
) -> None:
    """Create an index from ``protect_documents``. Redaction happens before anything is sent."""
    destination.require_absent(index_name)
    with scratch(documents.sparkSession):
        redacted = protect_documents(
            documents, sensitive_species, backbone, grid_degrees
        )
        destination.create(
            index_name, redacted.select("id", "doc", "is_protected"), limits
        )


def protect_documents(
    documents: DataFrame,
    sensitive_species: DataFrame,
    backbone: DataFrame,
    grid_degrees: float = 0.25,
) -> DataFrame:
    """Redact each ``doc`` matching ``sensitive_species(species_key)``, and add ``is_protected``.

    Subspecies count as their species. The location keeps only its country and its coordinates,
    rounded down to the grid, and terms that reveal the location are removed from the verbatim core.
    Everything else is unchanged, and the operation is idempotent.
    """
    taxa = with_columns(backbone, species_key=SPECIES_KEY_SQL).join(
        sensitive_species, "species_key", "left_semi"
    )
    taxa = materialize(taxa.selectExpr("taxon_key", "true AS sensitive"), "sensitive")
    accepted_key = "bigint(get_json_object(doc, '$.taxon.accepted_key'))"
    flagged = join_lookup(
        documents, "_sensitive", taxa, accepted_key, fits_broadcast(taxa, "64")
    )
    return with_output_columns(
        documents,
        flagged,
        doc=f"if(_sensitive, {_redacted_document_sql(grid_degrees)}, doc)",
        is_protected="_sensitive IS NOT NULL",
    )


def _redacted_document_sql(grid: float) -> str:
    """Return SQL that redacts a document's ``location`` and ``verbatim`` parts.

    All other parts, including unknown ones, pass through as JSON text.
    """

    def floor_to_grid(degrees: str) -> str:
        # With a grid such as 0.1, floating-point error can floor an on-grid value one step too low.
        lower, upper = (
            f"round((floor({degrees} / {grid}D) + {n}) * {grid}D, 12)" for n in (0, 1)
        )
        return f"if({upper} <= {degrees}, {upper}, {lower})"

    def rewrite_part(name: str, **fields: str) -> str:
        parsed = f"from_json(part.value, '{PART_TYPES[name]}')"
        return let("old", parsed, to_json_sql(struct_of(**fields)))

    location = rewrite_part(
        "location",
        latitude=floor_to_grid("old.latitude"),
        longitude=floor_to_grid("old.longitude"),
        country_code="old.country_code",
        country_name="old.country_name",
    )
    is_public_term = (
        f"term NOT IN {_SENSITIVE_TERMS} AND NOT endswith(term, 'InMeters')"
    )
    core = f"map_filter(old.core, (term, cell) -> {is_public_term})"
    value = f"""CASE part.key
        WHEN 'id' THEN {_to_json_string("part.value")}
        WHEN 'location' THEN {location}
        WHEN 'verbatim' THEN {rewrite_part("verbatim", core=core, extensions="old.extensions")}
        ELSE part.value
    END"""
    parts = "map_entries(from_json(doc, 'map<string, string>'))"
    members = (
        f"transform({parts}, part -> {_to_json_string('part.key')} || ':' || {value})"
    )
    return f"'{{' || array_join({members}, ',') || '}}'"


def _to_json_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"
