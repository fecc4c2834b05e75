"""A stale writer never overwrites a concurrent writer's committed changes."""

import pytest

from specimill.sinks.table import KeyedTable
from specimill.sinks.versions import ConcurrentWriteError


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), ["id"])


def rows(table: KeyedTable, **docs: str):
    values = ", ".join(f"('{id}', '{doc}')" for id, doc in docs.items())
    return table.spark.sql(f"VALUES {values} AS t(id, doc)")


def inject_concurrent_upsert(method_name: str, monkeypatch, **docs: str) -> None:
    """Simulate a concurrent upsert just before the next call to the given KeyedTable method."""

    def upsert_then_call(table: KeyedTable, *args):
        monkeypatch.undo()
        table.upsert(rows(table, **docs))
        return getattr(table, method_name)(*args)

    monkeypatch.setattr(KeyedTable, method_name, upsert_then_call)


def test_create_does_not_overwrite_concurrently_created_table(table, monkeypatch):
    inject_concurrent_upsert("_checked", monkeypatch, a="theirs")
    with pytest.raises(ConcurrentWriteError):
        table.create(rows(table, a="mine"))
    assert dict(table.read().collect()) == {"a": "theirs"}


def test_compaction_does_not_lose_concurrent_upsert(table, monkeypatch):
    table.create(rows(table, a="old"))
    inject_concurrent_upsert("_compacted", monkeypatch, b="theirs")
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert dict(table.read().collect()) == {"a": "old", "b": "theirs"}


def test_commit_can_be_retried_after_write_conflict(table, monkeypatch):
    table.create(rows(table, a="old", b="old"))
    staged_part = table.stage(rows(table, b="mine"))
    inject_concurrent_upsert("_tidied", monkeypatch, b="theirs", c="theirs")
    with pytest.raises(ConcurrentWriteError):
        table.commit(staged_part)
    table.remove_own_superseded()
    table.commit(staged_part)
    assert dict(table.read().collect()) == {"a": "old", "b": "mine", "c": "theirs"}
