"""The flat, typed occurrence table that reports, maps and models read instead of documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from specimill.facets.base import Facet, apply_facets
from specimill.functions.issues import merge_issue_codes
from specimill.functions.sql import with_columns, struct_of
from specimill.sinks.table import KeyedTable

# The columns that each facet contributes.
FACET_COLUMNS = {
    "basic": {
        "basis_of_record": "basic.basis_of_record",
        "sex": "basic.sex",
        "individual_count": "basic.individual_count",
    },
    "temporal": {
        "year": "temporal.year",
        "month": "temporal.month",
        "date_start": "temporal.date_start",
        "record_day": "if(temporal.date_start = temporal.date_end, temporal.date_start, NULL)",
    },
    "location": {
        "latitude": "location.latitude",
        "longitude": "location.longitude",
        "country_code": "location.country_code",
        "uncertainty_m": "location.uncertainty_m",
        "elevation_m": "location.elevation_m",
        "mappable": """location.latitude IS NOT NULL AND NOT
            arrays_overlap(location.issues, array('COORDINATE_ZERO', 'COUNTRY_MISMATCH'))""",
    },
    "taxon": {
        "accepted_key": "taxon.accepted_key",
        "accepted_name": "taxon.accepted_name",
        "kingdom": "taxon.kingdom",
        "family": "taxon.family",
        "species_key": "species_key",
    },
}


def build_occurrence_table(
    records: DataFrame,
    facets: Sequence[Facet],
    keep: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Return ``id``, ``dataset_key``, the ``keep`` columns, the facet columns and ``issues``."""
    facet_names = [facet.name for facet in facets]
    columns = {
        column: sql
        for name in facet_names
        for column, sql in FACET_COLUMNS.get(name, {}).items()
    }
    interpreted = apply_facets(records, facets, source)
    typed = with_columns(
        interpreted, _typed=struct_of(**columns, issues=merge_issue_codes(facet_names))
    )
    return typed.selectExpr("id", "dataset_key", *keep, "_typed.*")


def write_occurrence_table(
    records: DataFrame, facets: Sequence[Facet], path: str
) -> DataFrame:
    """Write the occurrence table, overwriting any existing one, and read it back."""
    table = KeyedTable(records.sparkSession, path, ["id"])
    table.replace(build_occurrence_table(records, facets))
    return table.read()
