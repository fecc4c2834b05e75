"""Queries that read, validate, compare and write archives."""

from pyspark.sql import DataFrame, SparkSession

from specimill.analytics.versions import version_changes
from specimill.plans.export import export_by_country, read_export
from specimill.queries.inputs import QueryInputs
from specimill.sources.archives import Archives
from specimill.sources.deliveries import open_deliveries


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered archive's structural status, with counts of rows and id problems."""
    return (
        _opened(spark, data_dir).validation_report().drop("dataset_key", "delivered_at")
    )


def archive_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns, defaults and dialects declared by valid archives."""
    return _opened(spark, data_dir).fields()


def read_archive_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all valid archives delivered as directories."""
    return _list_archive_rows(_opened(spark, data_dir, "zip_bytes IS NULL"))


def read_archive_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all valid archives delivered as zip files."""
    return _list_archive_rows(_opened(spark, data_dir, "zip_bytes IS NOT NULL"))


def quarantine_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows whose fields do not match their descriptor, and report their locations."""
    key_columns = ("archive_key", "member_no", "file_name", "row_no")
    quarantine = QueryInputs(spark, data_dir).new_table("quarantine", *key_columns)
    quarantine.create(_opened(spark, data_dir).ragged_rows())
    output_columns = ("id", "fault", "size(cells) AS cells", "declared_cells")
    return quarantine.read().selectExpr(*key_columns, *output_columns)


def archive_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed and changed by each new version of a dataset."""
    return version_changes(_opened(spark, data_dir))


def export_clean_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned records as one zip per country, and read the zips back."""
    inputs = QueryInputs(spark, data_dir)
    occurrences = inputs.occurrences(
        "id",
        "country_code",
        "basis_of_record",
        "record_day",
        "latitude",
        "longitude",
        "accepted_name",
        "occurrence_remarks",
    )
    zips = export_by_country(
        occurrences, inputs.table("measurements"), inputs.new_path("export")
    )
    return read_export(zips, inputs.new_path("staging"))


def _opened(spark: SparkSession, data_dir: str, packaging: str = "true") -> Archives:
    inputs = QueryInputs(spark, data_dir)
    return open_deliveries(
        inputs.table("archives").filter(packaging), inputs.new_path("staging")
    )


def _list_archive_rows(archives: Archives) -> DataFrame:
    terms_expr = (
        r"array_join(transform(map_entries(terms), t -> t.key || '=' || t.value), '\n')"
    )
    return archives.rows().selectExpr(
        "archive_key", "is_core", "row_type", "id", f"{terms_expr} AS terms"
    )
