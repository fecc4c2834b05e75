"""Reprocessing is idempotent, both for deliberate reruns and for crash recovery."""

from dataclasses import dataclass, field
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from specimill.plans.republish import DatasetIndex
from specimill.plans.revise import RevisedIndex
from specimill.queries.inputs import QueryInputs
from specimill.runtime import files
from specimill.runtime.workspace import scratch, new_work_path
from specimill.sinks import table as keyed
from specimill.sinks.table import KeyedTable
from specimill.streaming.indexing import index_revisions
from specimill.streaming.monitors import id_statuses
from specimill.streaming.running import Replay, catch_up, upsert_stream
from tests.compare import assert_same_rows, is_blank, collect_rows, read_table_rows
from tests.made_archives import INVALID_ARCHIVE_CASES


@dataclass(frozen=True)
class CrashingTable(KeyedTable):
    """A table that fails the job after a commit, before the stream checkpoints its progress."""

    crashes: list[Exception] = field(default_factory=list)

    def commit(self, part: dict) -> None:
        super().commit(part)
        if self.crashes:
            raise self.crashes.pop()


@pytest.fixture
def data(spark, odd_dir):
    return QueryInputs(spark, str(odd_dir))


def test_stream_crash_after_commit_creates_no_duplicates(spark, data):
    df = data.table("occurrences")
    checkpoint_dir = data.new_path("progress")
    replay = Replay.of(df, data.new_path("replay"), 2, ["harvested_at"])
    table = CrashingTable(
        spark, data.new_path("ids"), ["id"], crashes=[OSError("made-up crash")]
    )
    writer = upsert_stream(id_statuses(replay.stream), table)

    replay.deliver(0)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        catch_up(spark, writer, checkpoint_dir)
    replay.deliver(1)
    catch_up(spark, writer, checkpoint_dir)
    assert_same_rows(collect_rows(table.read()), collect_rows(id_statuses(df)))


def test_reapplying_revisions_does_not_rewrite_documents(data, odd_dir):
    revised_index = RevisedIndex(
        data.new_table("index", "id"), data.new_table("blank", "revision_key"), []
    )
    revised_index.apply(data.table("occurrence_revisions"))
    initial_files = set(revised_index.documents().inputFiles())
    revised_index.apply(data.table("occurrence_revisions"))

    assert set(revised_index.documents().inputFiles()) == initial_files
    blank_id_keys = {
        r["revision_key"]
        for r in read_table_rows(odd_dir, "occurrence_revisions")
        if is_blank(r["id"])
    }
    assert sorted(
        row.revision_key for row in revised_index.quarantine.read().collect()
    ) == sorted(blank_id_keys)


def test_reapplying_deliveries_does_not_rewrite_documents(spark, data):
    index = DatasetIndex(spark, data.new_path("datasets"), data.new_path("staging"), [])
    index.apply(data.table("archives"))
    initial_files = set(index.documents.read().inputFiles())
    index.apply(data.table("archives"))

    assert set(index.documents.read().inputFiles()) == initial_files
    assert index.quarantine().count() == len(INVALID_ARCHIVE_CASES)


def test_storage_does_not_grow_with_batch_count(spark, data, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_PARTS", 3)
    index = data.new_table("index", "id")
    revised_index = RevisedIndex(index, data.new_table("blank", "revision_key"), [])
    stub_writer = SimpleNamespace(foreachBatch=lambda func: func)
    on_batch = index_revisions(SimpleNamespace(writeStream=stub_writer), revised_index)
    revisions_df = data.table("occurrence_revisions")
    with scratch(spark):
        workspace = new_work_path(spark, "any").rpartition("/")[0]
        for batch_id in range(20):
            on_batch(revisions_df.filter(f"revision_key % 20 = {batch_id}"), batch_id)
            assert files.children(workspace) == []
            assert len(files.children(files.join(index.path, "parts"))) <= 5
