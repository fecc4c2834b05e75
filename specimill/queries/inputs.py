"""Input tables of a data directory, and the preparation steps shared by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from specimill.facets import standard
from specimill.facets.base import BUILT_IN_FACETS, Facet
from specimill.lookups.countries import CountryLookup
from specimill.lookups.names import NameLookup
from specimill.operators.documents import build_documents
from specimill.operators.identity import unique_ids
from specimill.operators.verbatim import build_records_from_tables
from specimill.plans.occurrence_table import FACET_COLUMNS, build_occurrence_table
from specimill.runtime.session import with_defaults
from specimill.runtime.workspace import materialize, new_work_path
from specimill.sinks.table import INDEX_COMPRESSION, KeyedTable
from specimill.sources.tables import read_table
from specimill.terms import MEASUREMENT, MULTIMEDIA

# In queries that demonstrate incremental updates, data before this time forms the initial load.
INITIAL_LOAD_CUTOFF = "TIMESTAMP_NTZ '2025-03-15 00:00:00'"

# Occurrence table columns needed to map species locations.
MAP_COLUMNS = ("mappable", "latitude", "longitude", "species_key")


class QueryInputs:
    """Loads one query's inputs from a data directory. Nothing is cached between queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = with_defaults(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def records(self) -> DataFrame:
        """Return the harvested records that pass the unique id filter."""
        return unique_ids(self.table("occurrences"), stored=True)

    def extensions(self) -> dict[str, DataFrame]:
        return {
            MULTIMEDIA: self.table("multimedia"),
            MEASUREMENT: self.table("measurements"),
        }

    def countries(self) -> CountryLookup:
        return CountryLookup.of(self.table("boundaries"))

    def taxonomy(self) -> NameLookup:
        return NameLookup.of(self.table("backbone"))

    def facets(self, names: Sequence[str] = BUILT_IN_FACETS) -> list[Facet]:
        """Return the named built-in facets, reading only the lookup tables they need."""
        factories = {
            "location": lambda: standard.location_facet(self.countries()),
            "temporal": lambda: standard.TEMPORAL_FACET,
            "basic": lambda: standard.basic_facet(self.table("vocabularies")),
            "multimedia": lambda: standard.MULTIMEDIA_FACET,
            "measurements": lambda: standard.MEASUREMENTS_FACET,
            "taxon": lambda: standard.taxon_facet(self.taxonomy()),
        }
        return [factory() for name, factory in factories.items() if name in names]

    def core_facets(self) -> list[Facet]:
        return standard.core_facets(self.table("vocabularies"))

    def documents(self, facets: Sequence[Facet]) -> DataFrame:
        harvested = self.table("occurrences")
        records = build_records_from_tables(harvested, self.extensions())
        return build_documents(records, facets, source=harvested)

    def occurrences(self, *columns: str) -> DataFrame:
        """Materialize the requested occurrence table columns and raw record columns.

        Only the facets these columns need are interpreted, so ``issues`` covers only those facets.
        """
        facet_names = [
            name
            for name, typed_columns in FACET_COLUMNS.items()
            if typed_columns.keys() & set(columns)
        ]
        standard_columns = {"id", "dataset_key", "issues"}.union(
            *FACET_COLUMNS.values()
        )
        raw_columns = [column for column in columns if column not in standard_columns]
        harvested = self.table("occurrences")
        table = build_occurrence_table(
            self.records(), self.facets(facet_names), raw_columns, harvested
        )
        return materialize(table.selectExpr(*columns), "occurrences")

    def new_path(self, label: str) -> str:
        """Return an unused output path in the cluster's shared directory."""
        return new_work_path(self.spark, label)

    def new_table(self, label: str, *key_columns: str) -> KeyedTable:
        return KeyedTable(
            self.spark, self.new_path(label), key_columns, compression=INDEX_COMPRESSION
        )
