"""Test that a large keyed table rewrites only heavily updated buckets and is never shuffled."""

import random
import re

import pytest

from specimill.runtime.session import with_defaults
from specimill.runtime.settings import BROADCAST_BYTES, BUCKET_BYTES
from specimill.sinks import buckets, table
from specimill.sinks.batches import BatchLimits
from specimill.sinks.table import KeyedTable

ROWS = 8000


@pytest.fixture
def session(spark):
    """Return a session with 80 KB buckets and a broadcast limit of about 30 keys."""
    test_session = with_defaults(spark.newSession())
    test_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    test_session.conf.set(BROADCAST_BYTES.key, 2000)
    test_session.conf.set(BUCKET_BYTES.key, 80_000)
    return test_session


def documents(session, version: str, condition: str = "true", count: int = ROWS):
    doc_expr = f"'{version}' || sha2('{version}' || id, 256) AS doc"
    return (
        session.range(0, count, numPartitions=2)
        .filter(condition)
        .selectExpr("id", doc_expr)
    )


def versions(index: KeyedTable) -> dict[int, str]:
    rows = index.read().collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: row.doc[0] for row in rows}


def get_data_files(index: KeyedTable) -> set[str]:
    return {path for path in index.read().inputFiles() if "/rows/" in path}


def get_bucket_ids(paths: set[str]) -> set[int]:
    return {int(re.search("_bucket=([0-9]+)", path)[1]) for path in paths}


def test_upsert_above_broadcast_limit_rewrites_only_heavily_updated_buckets(
    session, tmp_path, capsys
):
    index = KeyedTable(session, str(tmp_path), ["id"])
    index.create(documents(session, "a"))
    assert ["_bucket=" in path for path in get_data_files(index)] == [False, False]
    index.compact()
    index.remove_own_superseded()
    base_files = get_data_files(index)
    expected = dict.fromkeys(range(ROWS), "a")
    n_buckets = len(get_bucket_ids(base_files))
    assert len(base_files) == n_buckets > 5 and not index.unused_folders()

    index.upsert(documents(session, "b", "id % 20 = 0", ROWS + 100))
    expected |= dict.fromkeys(range(0, ROWS + 100, 20), "b")
    assert base_files <= get_data_files(index)

    skewed_df = documents(
        session, "c", f"{buckets.bucket_id_sql(['id'], n_buckets)} = 3 AND id % 4 > 0"
    )
    index.upsert(skewed_df.union(documents(session, "c", "id % 100 = 0")))
    expected |= dict.fromkeys(
        [*(row.id for row in skewed_df.collect()), *range(0, ROWS, 100)], "c"
    )
    assert (
        get_bucket_ids(base_files - get_data_files(index)) == {3}
        and len(base_files - get_data_files(index)) == 1
    )

    index.upsert(documents(session, "d", "id IN (0, 20, 21)"))
    assert versions(index) == expected | dict.fromkeys([0, 20, 21], "d")
    index.read().explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange hashpartitioning" not in plan and plan.count("BroadcastExchange") == 2
    )
    assert get_bucket_ids(
        {path for path in index.unused_folders() if "_bucket" in path}
    ) == {3}
    index.remove_own_superseded()
    assert not index.unused_folders() and index.read().count() == len(expected)


def test_failed_bucket_compaction_preserves_previous_version(
    session, tmp_path, monkeypatch
):
    index = KeyedTable(
        session, str(tmp_path), ["id"], limits=BatchLimits(90), least_buckets=4
    )
    index.create(documents(session, "a", count=800))
    assert len(list((tmp_path / "parts").iterdir())) == 1
    sizes = (
        index.read()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) == 90

    def simulate_failure(*_):
        raise OSError("made-up stop")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up stop"):
        patched.setattr(buckets, "separated", simulate_failure)
        index.upsert(documents(session, "b", count=900))
    assert versions(index) == dict.fromkeys(range(800), "a")
    index.upsert(documents(session, "b", count=900))
    assert versions(index) == dict.fromkeys(range(900), "b")

    index.upsert(documents(session, "c", "id >= 850", 3 * ROWS))
    assert len(get_bucket_ids(get_data_files(index))) > 16
    assert versions(index) == {id: "b" if id < 850 else "c" for id in range(3 * ROWS)}


def test_unit_replacements_and_deletes_match_in_memory_model(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MOST_PARTS", 2)
    index = KeyedTable(
        session, str(tmp_path), ["site", "dataset", "id"], ["site", "dataset"]
    )
    rng, expected = random.Random(1), {}
    for version, count in enumerate([600, 60, 3, 2, 4, 40, 200, 1, 35]):
        sizes = {unit: rng.choice([0, 4, 20]) for unit in rng.sample(range(620), count)}
        expected |= {unit: (version, size) for unit, size in sizes.items()}
        values_sql = ", ".join(
            f"('{unit // 11}', {unit % 11}, {size})" for unit, size in sizes.items()
        )
        ledger_df = session.sql(f"VALUES {values_sql} t(site, dataset, size)")
        ledger_df = ledger_df.selectExpr("*", f"{version} AS version")
        df = ledger_df.selectExpr("*", "explode(sequence(0, size)) AS id").filter(
            "id < size"
        )
        df = df.selectExpr("*", "sha2(string(struct(*)), 256) AS doc")
        index.commit(index.stage(df.coalesce(1), ledger_df.coalesce(1)))

        unit_expr = "int(site) * 11 + dataset"
        actual = index.read().selectExpr(unit_expr, "version", "id").collect()
        assert sorted(actual) == sorted(
            (u, v, i) for u, (v, n) in expected.items() for i in range(n)
        )
    ledger_rows = index.ledger().selectExpr(unit_expr, "version", "size").collect()
    assert sorted(ledger_rows) == sorted(
        (unit, *state) for unit, state in expected.items()
    )
