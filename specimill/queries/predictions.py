"""Prediction and clustering queries. Predictive models use a 20% holdout for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from specimill.analytics.traits import extract_numeric_measurements
from specimill.facets.basic import interpret_basic
from specimill.facets.taxon import interpret_taxonomy
from specimill.models.basis_of_record import predict_basis
from specimill.models.bioregions import find_bioregions
from specimill.models.body_mass import extract_body_sizes, impute_mass
from specimill.models.distribution import score_cells
from specimill.models.georeference import georeference
from specimill.queries.inputs import MAP_COLUMNS, QueryInputs


def predict_basis_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the basis of record where it is missing and for the held-out datasets."""
    inputs = QueryInputs(spark, data_dir)
    records = interpret_basic(inputs.records(), inputs.table("vocabularies"))
    return predict_basis(records, held_out="dataset_key % 5 = 0")


def georeference_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict coordinates where they are missing and for the held-out years."""
    columns = (
        "id",
        "locality",
        "country_code",
        "latitude",
        "longitude",
        "mappable",
        "year",
        "issues",
    )
    return georeference(
        QueryInputs(spark, data_dir).occurrences(*columns), held_out="year % 5 = 0"
    )


def species_distribution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the suitability of each held-out grid cell for each well-recorded species."""
    occurrences = QueryInputs(spark, data_dir).occurrences("elevation_m", *MAP_COLUMNS)
    return score_cells(occurrences, held_out="(cell_lat + 2 * cell_lon) % 5 = 0")


def cluster_bioregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster five-degree grid cells into eight regions by species composition."""
    return find_bioregions(
        QueryInputs(spark, data_dir).occurrences(*MAP_COLUMNS), regions=8
    )


def impute_body_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute body mass for measured records that lack it and for the held-out datasets."""
    inputs = QueryInputs(spark, data_dir)
    body_sizes = extract_body_sizes(
        extract_numeric_measurements(inputs.table("measurements"))
    )
    records = interpret_taxonomy(
        inputs.records().join(body_sizes, "id"), inputs.taxonomy()
    )
    return impute_mass(records, held_out="dataset_key % 5 = 0")
