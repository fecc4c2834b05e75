"""An index that serves the latest valid version of every dataset."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from specimill.facets.base import Facet
from specimill.functions.sql import aliased_columns
from specimill.operators.documents import build_documents
from specimill.operators.identity import latest_per_key
from specimill.operators.verbatim import build_records_from_archives
from specimill.plans.archive_to_index import rows_to_survey
from specimill.runtime import files
from specimill.runtime.workspace import materialize_with_count, scratch
from specimill.sinks.table import KeyedTable
from specimill.sources.deliveries import open_deliveries
from specimill.sources.packaging import OK

_VERSION_ORDER = ("delivered_at", "archive_key")


@dataclass(frozen=True)
class DatasetIndex:
    """Documents keyed by ``dataset_key`` and ``id``, plus a delivery log, stored under ``path``."""

    spark: SparkSession
    path: str
    staging_path: str
    facets: Sequence[Facet]

    @property
    def documents(self) -> KeyedTable:
        """The documents table, whose ledger tracks the version being served for each dataset."""
        path = files.join(self.path, "documents")
        return KeyedTable(
            self.spark, path, key=["dataset_key", "id"], unit=["dataset_key"]
        )

    @property
    def deliveries(self) -> KeyedTable:
        return KeyedTable(
            self.spark, files.join(self.path, "deliveries"), key=["archive_key"]
        )

    def apply(self, deliveries: DataFrame) -> None:
        """Ingest deliveries (full dataset snapshots), which may be duplicated or out of order.

        Only a dataset's latest valid version is interpreted, and only if it is newer than the one
        being served. It then replaces all of the dataset's documents atomically.
        """
        with scratch(self.spark), files.ScratchFolder(
            self.staging_path, "deliveries"
        ) as staging_folder:
            archives = open_deliveries(deliveries, staging_folder)
            valid_versions = (
                archives.statuses()
                .filter(f"status = '{OK}'")
                .select("dataset_key", *_VERSION_ORDER)
            )
            latest_versions = latest_per_key(
                valid_versions, ["dataset_key"], _VERSION_ORDER
            )
            new_versions, count = materialize_with_count(
                self.documents.newer_than_ledger(latest_versions, _VERSION_ORDER)
            )
            if count or not self.documents.exists():
                new_archives = archives.only(new_versions)
                records = build_records_from_archives(new_archives).join(
                    new_versions, "archive_key"
                )
                keep_columns = ["dataset_key", "archive_key"]
                source = rows_to_survey(new_archives, self.facets)
                documents = build_documents(records, self.facets, keep_columns, source)
                self.documents.commit(
                    self.documents.stage(documents, ledger=new_versions)
                )
            self.deliveries.commit(self.deliveries.stage(archives.statuses()))

    def quarantine(self) -> DataFrame:
        """Return the invalid deliveries with their status."""
        return self.deliveries.read().filter(f"status != '{OK}'")

    def overview(self) -> DataFrame:
        """Return each dataset's delivery counts, current version and document counts."""
        delivery_counts = aliased_columns(
            deliveries="count(*)", broken_deliveries=f"count_if(status != '{OK}')"
        )
        document_counts = aliased_columns(
            documents="count(*)", documents_with_issues="count_if(issue_count > 0)"
        )
        return (
            self.deliveries.read()
            .groupBy("dataset_key")
            .agg(*delivery_counts)
            .join(self.documents.ledger().drop("delivered_at"), "dataset_key", "left")
            .join(
                self.documents.read().groupBy("dataset_key").agg(*document_counts),
                "dataset_key",
                "left",
            )
            .fillna(0, ["documents", "documents_with_issues"])
        )
