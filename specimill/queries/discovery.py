"""Record discovery queries: search, the taxonomy tree and approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from specimill.analytics import search, sketches, taxonomy
from specimill.analytics.traits import extract_numeric_measurements
from specimill.queries.inputs import QueryInputs
from specimill.runtime.workspace import materialize
from specimill.sinks.table import INDEX_COMPRESSION


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a faceted search over stored documents.

    Matches animal records with images from around the Pacific and Indian Oceans, 1990 to 2020.
    """
    inputs = QueryInputs(spark, data_dir)
    return search.faceted_search(
        materialize(
            inputs.documents(inputs.facets()),
            "documents",
            compression=INDEX_COMPRESSION,
        ),
        parts=["basic", "temporal", "location", "taxon", "multimedia", "issues"],
        condition="""taxon.kingdom = 'Animalia'
            AND temporal.date_end >= DATE '1990-01-01' AND temporal.date_start <= DATE '2020-12-31'
            AND location.latitude BETWEEN -50 AND 70
            AND (location.longitude >= 20 OR location.longitude <= -100)
            AND array_contains(multimedia.items.type, 'IMAGE')""",
        fields={
            "basis_of_record": "basic.basis_of_record",
            "country_code": "location.country_code",
            "family": "taxon.family",
            "year": "temporal.year",
            "issue": "issues",
        },
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 records whose locality and remarks best match "marsh", "nest" and "trap"."""
    return search.keyword_search(
        QueryInputs(spark, data_dir).records(), ["marsh", "nest", "trap"]
    )


def taxon_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and species under every taxon, for drilling down from the kingdom level."""
    inputs = QueryInputs(spark, data_dir)
    return taxonomy.tree_counts(
        inputs.occurrences("accepted_key", "species_key"), inputs.table("backbone")
    )


def approx_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct species counts by country and year, with totals, from stored sketches."""
    occurrences = QueryInputs(spark, data_dir).occurrences(
        "country_code", "year", "species_key"
    )
    return sketches.species_estimates(
        materialize(sketches.species_sketches(occurrences), "sketches")
    )


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles for each kind of measurement."""
    inputs = QueryInputs(spark, data_dir)
    measurements = extract_numeric_measurements(inputs.table("measurements"))
    return sketches.measurement_quantiles(
        measurements.join(inputs.occurrences("id"), "id", "left_semi")
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent scientific names that account for most lookups."""
    return sketches.frequent_values(
        QueryInputs(spark, data_dir).table("occurrences"), "scientific_name"
    )


def approx_dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of datasets whose occurrences largely overlap."""
    inputs = QueryInputs(spark, data_dir)
    return sketches.dataset_overlap(
        inputs.occurrences("dataset_key", "species_key", "record_day")
    )
