"""Queries for individual facets, and for the documents and typed table that combine them."""

from pyspark.sql import DataFrame, SparkSession

from specimill.facets import basic, location, taxon, temporal
from specimill.facets.base import BUILT_IN_FACETS, apply_facets
from specimill.facets.collectors import collectors_facet
from specimill.facets.measurements import list_measurements
from specimill.facets.multimedia import list_media
from specimill.functions.dates import span_fields
from specimill.functions.issues import format_issue_codes
from specimill.functions.sql import aliased_columns
from specimill.functions.text import is_filled, trimmed
from specimill.operators.documents import build_documents, parse_documents
from specimill.operators.verbatim import build_records_from_tables
from specimill.plans.occurrence_table import FACET_COLUMNS, write_occurrence_table
from specimill.queries.inputs import QueryInputs
from specimill.runtime.threads import side_by_side


def interpret_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpret each record's controlled vocabulary terms and individual count."""
    inputs = QueryInputs(spark, data_dir)
    return _flatten_facet(
        basic.interpret_basic(inputs.records(), inputs.table("vocabularies")), "basic"
    )


def parse_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its row count and parsed date range."""
    dated_rows = (
        QueryInputs(spark, data_dir)
        .table("occurrences")
        .filter(is_filled("event_date"))
    )
    date_counts = dated_rows.groupBy(
        *aliased_columns(date_text=trimmed("event_date"))
    ).agg(*aliased_columns(row_count="count(*)"))
    date_spans = temporal.with_date_span(date_counts, "span", "date_text")
    return date_spans.select(
        *date_counts.columns, *aliased_columns(**span_fields("span"))
    )


def interpret_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpret each record's date range."""
    return _flatten_facet(
        temporal.interpret_temporal(QueryInputs(spark, data_dir).records()), "temporal"
    )


def interpret_multimedia(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's media items."""
    inputs = QueryInputs(spark, data_dir)
    return _flatten_items(list_media(inputs.records(), inputs.table("multimedia")))


def interpret_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's typed measurements and facts."""
    inputs = QueryInputs(spark, data_dir)
    return _flatten_items(
        list_measurements(inputs.records(), inputs.table("measurements"))
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries containing each record's original point, and return the first by code."""
    inputs = QueryInputs(spark, data_dir)
    return location.reverse_geocode(inputs.records(), inputs.countries()).selectExpr(
        "id",
        "latitude",
        "longitude",
        "size(containing) AS countries",
        "array_min(containing) AS country_code",
    )


def interpret_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's coordinates and country against each other, and correct them."""
    inputs = QueryInputs(spark, data_dir)
    return _flatten_facet(
        location.interpret_point(inputs.records(), inputs.countries()), "point"
    )


def interpret_place_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpret each record's locality, coordinate uncertainty, elevation and depth."""
    return _flatten_facet(
        location.interpret_place_details(QueryInputs(spark, data_dir).records()),
        "place_details",
    )


def parse_scientific_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's name into canonical form, separating its authors and qualifiers."""
    return taxon.parse_names(QueryInputs(spark, data_dir).records()).select(
        "id", "parsed_name.*"
    )


def interpret_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's accepted taxon and classification."""
    inputs = QueryInputs(spark, data_dir)
    with side_by_side(spark) as submit:
        matcher_future = submit(
            taxon.survey_names, inputs.table("occurrences"), inputs.taxonomy()
        )
        records = inputs.records()
    return _flatten_facet(matcher_future.result()(records), "taxon")


def facets_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all six facets to each record, and return the issues raised by each facet."""
    inputs = QueryInputs(spark, data_dir)
    harvested = inputs.table("occurrences")
    records = build_records_from_tables(harvested, inputs.extensions())
    issue_columns = (
        f"array_join({facet}.issues, ',') AS {facet}_issues"
        for facet in BUILT_IN_FACETS
    )
    return apply_facets(records, inputs.facets(), harvested).selectExpr(
        "id", *issue_columns
    )


def apply_custom_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents with a custom collectors facet alongside a built-in facet."""
    inputs = QueryInputs(spark, data_dir)
    facets = [*inputs.facets(["basic"]), collectors_facet()]
    documents = build_documents(
        build_records_from_tables(inputs.table("occurrences"), {}), facets
    )
    parsed = parse_documents(
        documents, "basic", "issues", collectors="struct<names: array<string>>"
    )
    return parsed.selectExpr(
        "id",
        "array_join(json_object_keys(doc), ',') AS top_level_keys",
        "basic.basis_of_record",
        "array_join(collectors.names, '|') AS collectors",
        "size(collectors.names) AS collector_count",
        format_issue_codes("issues"),
    )


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one JSON document per record, with all six facets and the verbatim record."""
    inputs = QueryInputs(spark, data_dir)
    return inputs.documents(inputs.facets())


def interpreted_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat, typed occurrence table and read it back."""
    inputs = QueryInputs(spark, data_dir)
    facets = inputs.facets(list(FACET_COLUMNS))
    return write_occurrence_table(
        inputs.records(), facets, inputs.new_path("occurrences")
    ).selectExpr(
        "id",
        "dataset_key",
        "basis_of_record",
        "individual_count",
        "year",
        "month",
        "record_day",
        "latitude",
        "longitude",
        "country_code",
        "uncertainty_m",
        "elevation_m",
        "accepted_key",
        "kingdom",
        "family",
        "species_key",
        "mappable",
        format_issue_codes("issues"),
    )


def _flatten_facet(records: DataFrame, facet: str) -> DataFrame:
    return records.select("id", f"{facet}.*").selectExpr(
        "* EXCEPT (issues)", format_issue_codes("issues")
    )


def _flatten_items(items: DataFrame) -> DataFrame:
    return items.selectExpr("id", "item_no", "item.*", format_issue_codes("issues"))
