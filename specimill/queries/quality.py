"""Data quality reports for publishers and curators."""

from pyspark.sql import DataFrame, SparkSession

from specimill.analytics import places, quality, taxonomy, traits
from specimill.facets.standard import location_facet
from specimill.plans.occurrence_table import FACET_COLUMNS, build_occurrence_table
from specimill.queries.inputs import MAP_COLUMNS, QueryInputs
from specimill.runtime.workspace import materialize


def records_by_basis_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total records and records with issues by basis of record and year."""
    inputs = QueryInputs(spark, data_dir)
    occurrences = build_occurrence_table(
        inputs.records(), inputs.facets(["basic", "temporal"])
    )
    return quality.records_by_basis_and_year(occurrences)


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row outcomes and counts of dated, mappable and issue-free records per dataset."""
    inputs = QueryInputs(spark, data_dir)
    occurrences = build_occurrence_table(
        inputs.records(), inputs.facets(list(FACET_COLUMNS)), ["copies"]
    )
    return quality.dataset_quality(inputs.table("occurrences"), occurrences)


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each issue per dataset across all six facets, with example records."""
    inputs = QueryInputs(spark, data_dir)
    occurrences = build_occurrence_table(
        inputs.records(), inputs.facets(list(FACET_COLUMNS)), ["associated_media"]
    )
    occurrences = materialize(
        occurrences.select("id", "dataset_key", "associated_media", "issues")
    )
    issues = quality.record_issues(
        occurrences, inputs.table("multimedia"), inputs.table("measurements")
    )
    return quality.issue_counts(materialize(issues), occurrences)


def term_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each core term per dataset."""
    return quality.term_completeness(QueryInputs(spark, data_dir).records())


def unmapped_vocabulary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values missing from the controlled vocabularies, highest impact first."""
    inputs = QueryInputs(spark, data_dir)
    return quality.unmapped_spellings(inputs.records(), inputs.table("vocabularies"))


def unmatched_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three similar taxonomy names for each unmatched species name."""
    inputs = QueryInputs(spark, data_dir)
    return taxonomy.name_suggestions(inputs.records(), inputs.table("backbone"))


def resolve_synonym_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each synonym to its final taxon and flag broken or cyclic chains."""
    return taxonomy.resolve_synonyms(QueryInputs(spark, data_dir).table("backbone"))


def country_mismatch_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance to the declared country for each point that falls outside it."""
    inputs = QueryInputs(spark, data_dir)
    countries = inputs.countries().stored()
    occurrences = build_occurrence_table(inputs.records(), [location_facet(countries)])
    occurrences = materialize(
        occurrences.select("id", "country_code", "latitude", "longitude", "issues")
    )
    return places.country_mismatch_distances(
        occurrences, inputs.table("boundaries"), countries
    )


def geographic_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records more than 2,000 km from any other location of the same species."""
    return places.geographic_outliers(
        QueryInputs(spark, data_dir).occurrences("id", *MAP_COLUMNS)
    )


def duplicate_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records from different datasets that likely describe the same occurrence."""
    inputs = QueryInputs(spark, data_dir)
    return places.duplicate_clusters(
        inputs.occurrences("id", "dataset_key", "record_day", *MAP_COLUMNS)
    )


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurement values that are outliers for their species."""
    inputs = QueryInputs(spark, data_dir)
    return traits.measurement_outliers(
        inputs.occurrences("id", "species_key"), inputs.table("measurements")
    )


def shared_media_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List media files attached to multiple records, with their licences."""
    inputs = QueryInputs(spark, data_dir)
    return quality.shared_media(inputs.records(), inputs.table("multimedia"))
