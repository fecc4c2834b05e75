"""Resumable ingestion of a folder of archives into one index."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from specimill.facets.base import Facet
from specimill.functions.sql import with_columns
from specimill.plans.archive_to_index import archive_documents
from specimill.runtime import files
from specimill.runtime.workspace import scratch
from specimill.sinks.table import KeyedTable
from specimill.sources.archives import list_archives, open_archives
from specimill.sources.packaging import OK


@dataclass(frozen=True)
class CollectionIngest:
    """Indexes every archive in ``archives_folder`` that has not been processed yet.

    Archives are processed in batches (waves). A batch's documents and ledger entries are committed
    atomically, so a run interrupted at any point can resume without data loss or duplicates.
    """

    spark: SparkSession
    archives_folder: str
    staging_path: str
    index_folder: str
    index_name: str
    facets: Sequence[Facet]
    archives_per_wave: int = 100_000

    @property
    def index(self) -> KeyedTable:
        path = files.join(self.index_folder, self.index_name)
        return KeyedTable(
            self.spark, path, key=["archive_key", "id"], unit=["archive_key"]
        )

    def run(self) -> None:
        for batch in self.staged_waves():
            self.index.commit(batch)

    def staged_waves(self) -> Iterator[dict]:
        """Stage pending archives in batches, yielding each batch for the caller to commit."""
        pending = list_archives(self.spark, self.archives_folder)
        pending = with_columns(pending, wave=f"position DIV {self.archives_per_wave}")
        processed, run_id = self.finished(), 1
        if processed is not None:
            pending = pending.join(processed, "archive_key", "left_anti")
            run_id += processed.selectExpr("coalesce(max(run), 0)").first()[0]
        batch_ids = sorted(
            row.wave for row in pending.select("wave").distinct().collect()
        )
        # Create the index even if the folder has no archives.
        for batch_id in batch_ids or ([] if self.index.exists() else [0]):
            yield self._stage(pending.filter(f"wave = {batch_id}"), run_id)

    def finished(self) -> DataFrame | None:
        """Return the ``archive_key``, ``status`` and ``run`` of every processed archive."""
        return self.index.ledger()

    def quarantine(self) -> DataFrame:
        """Return the archives that were quarantined as invalid."""
        return self.finished().filter(f"status != '{OK}'")

    def _stage(self, listing: DataFrame, run_id: int) -> dict:
        with scratch(self.spark), files.ScratchFolder(
            self.staging_path, "unpacked"
        ) as staging_folder:
            archives = open_archives(listing, staging_folder)
            documents = archive_documents(archives, self.facets, keep=["archive_key"])
            ledger = archives.statuses().selectExpr(
                "archive_key", "status", f"{run_id} AS run"
            )
            return self.index.stage(documents, ledger)
