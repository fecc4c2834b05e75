"""Incrementally sync a search index with a stored index."""

from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise

from specimill.functions.sql import aliased_columns
from specimill.runtime.workspace import scratch
from specimill.sinks.batches import BatchLimits
from specimill.sinks.buckets import bucket_key_text
from specimill.sinks.bulk import PayloadFolder
from specimill.sinks.changes import compute_net_changes
from specimill.sinks.search import SearchHosts
from specimill.sinks.table import IndexExistsError, KeyedTable


@dataclass(frozen=True)
class SearchMirror:
    """Replicates a table's ``doc`` column to the index ``index_name`` at a destination.

    The document id is the table key. In a composite key, all values but the last are prefixed with
    their length and a colon. Sync progress is bookmarked in the table, which retains the versions
    the mirror still needs. Mirrors of one table that share an index name each need a distinct
    ``follower`` name.
    """

    table: KeyedTable
    destination: PayloadFolder | SearchHosts
    index_name: str
    limits: BatchLimits = BatchLimits()
    follower: str | None = None

    def catch_up(self) -> int:
        """Sync the index to the latest table version and return that version.

        The first call creates the index. An interrupted sync is replayed first, because skipping to
        a newer version would miss documents that were already sent and have since been reverted.
        """
        versions = self.table.versions
        follower = self.follower or self.index_name
        if not (latest_version := versions.newest()):
            raise FileNotFoundError(f"there is no table at {self.table.path}")
        if not (bookmarked_versions := versions.bookmarks().get(follower)):
            self.destination.require_absent(self.index_name)
            bookmarked_versions = [0]
        for from_version, to_version in pairwise(
            sorted({*bookmarked_versions, latest_version})
        ):
            versions.bookmark(follower, from_version, to_version)
            with scratch(self.table.spark):
                self._deliver(from_version, to_version)
            versions.bookmark(follower, to_version)
        return latest_version

    def _deliver(self, from_version: int, to_version: int) -> None:
        changes = compute_net_changes(self.table, from_version, to_version, ["doc"])
        doc_id = bucket_key_text([f"key.{column}" for column in self.table.key])
        documents = changes.select(*aliased_columns(doc_id=doc_id), "row.doc")
        if from_version == 0:
            with suppress(IndexExistsError):
                self.destination.create_index(self.index_name)
        self.destination.update(self.index_name, to_version, documents, self.limits)
