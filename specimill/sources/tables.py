"""Schemas and reader for the Parquet tables of harvested records, change feeds and lookups."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from specimill.runtime import files
from specimill.terms import CORE_COLUMNS, EXTENSION_COLUMNS, MEASUREMENT, MULTIMEDIA


def _string_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


_RECORD_DDL = f"id string, dataset_key bigint, {_string_columns_ddl(CORE_COLUMNS)}"
_HARVESTED_AT_DDL = "harvested_at timestamp_ntz"
_TAXON_DDL = """taxon_key bigint, parent_key bigint, accepted_key bigint, canonical_name string,
    taxon_rank string, kingdom string, phylum string, class_name string, order_name string,
    family string, genus string"""

SCHEMAS = {
    "occurrences": f"{_RECORD_DDL}, {_HARVESTED_AT_DDL}",
    "multimedia": f"coreid string, {_string_columns_ddl(EXTENSION_COLUMNS[MULTIMEDIA])}, {_HARVESTED_AT_DDL}",
    "measurements": f"coreid string, {_string_columns_ddl(EXTENSION_COLUMNS[MEASUREMENT])}, {_HARVESTED_AT_DDL}",
    "occurrence_revisions": f"""revision_key bigint, revised_at timestamp_ntz, withdrawn boolean,
        {_RECORD_DDL}""",
    "archives": """archive_key bigint, dataset_key bigint, delivered_at timestamp_ntz,
        zip_bytes binary, folder_files array<struct<file_name: string, file_bytes: binary>>""",
    "index_feed": "feed_key bigint, sent_at timestamp_ntz, doc string",
    "backbone": _TAXON_DDL,
    "backbone_edits": f"{_TAXON_DDL}, withdrawn boolean",
    "boundaries": """polygon_key bigint, country_code string, country_name string,
        rings array<array<struct<lon: double, lat: double>>>""",
    "vocabularies": "term string, spelling string, concept string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )
