"""Tests for keyed table lookups, deletes, time travel, net changes and search mirror syncs."""

import json
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from specimill.cli import main
from specimill.plans.mirror import SearchMirror
from specimill.runtime.session import with_defaults
from specimill.runtime.settings import BROADCAST_BYTES
from specimill.sinks import table
from specimill.sinks.batches import BatchLimits
from specimill.sinks.bulk import PayloadFolder, read_bulk, write_bulk
from specimill.sinks.changes import compute_net_changes
from specimill.sinks.search import SearchHosts
from specimill.sinks.table import IndexExistsError, KeyedTable, TableFolder


@pytest.fixture
def session(spark):
    """Return a session whose broadcast size limit fits about 30 keys."""
    test_session = with_defaults(spark.newSession())
    test_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    test_session.conf.set(BROADCAST_BYTES.key, 2000)
    return test_session


def create_docs_df(session, docs_by_id: dict):
    columns = [
        pa.array(list(values), pa.string())
        for values in (docs_by_id, docs_by_id.values())
    ]
    return session.createDataFrame(pa.table(columns, ["id", "doc"])).coalesce(2)


def collect_changes(
    index: KeyedTable, since: int, until: int, compare_cols=None
) -> list[tuple]:
    changes_df = compute_net_changes(index, since, until, compare_cols)
    return sorted(changes_df.select("key.id", "change", "row.doc").collect())


def expected_changes(old: dict, new: dict) -> list[tuple]:
    return [
        (
            id,
            "INSERTED" if id not in old else "UPDATED" if id in new else "DELETED",
            new.get(id),
        )
        for id in sorted(old | new)
        if old.get(id) != new.get(id)
    ]


def deliveries(session, folder) -> list[dict]:
    return [
        dict(read_bulk(session, str(path)).select("doc_id", "doc").collect())
        for path in sorted(folder.iterdir())
    ]


@pytest.mark.parametrize("n_buckets", [1, 4])
def test_snapshots_and_net_changes_match_dict_model(
    session, tmp_path, monkeypatch, n_buckets
):
    monkeypatch.setattr(table, "MOST_PARTS", 2)
    index = KeyedTable(session, str(tmp_path), ["id"], least_buckets=n_buckets)
    rng, snapshots = random.Random(2), [{}]
    steps = [
        ("replace", 100),
        ("delete", 5),
        ("upsert", 9),
        ("delete", 4),
        ("upsert", 60),
    ]
    for op, count in [*steps, ("delete", 50), ("replace", 70)]:
        batch = {str(id): rng.choice("ab") for id in rng.sample(range(120), count)}
        getattr(index, op)(create_docs_df(session, batch))
        untouched = {id: doc for id, doc in snapshots[-1].items() if id not in batch}
        snapshots.append(
            {"replace": batch, "upsert": untouched | batch, "delete": untouched}[op]
        )

    for version in (2, 4, 6):
        assert sorted(index.read(version).collect()) == sorted(
            snapshots[version].items()
        )
    for since, until in [(0, 2), *combinations((1, 4, 6), 2), (5, 7), (7, 7)]:
        assert collect_changes(index, since, until) == expected_changes(
            snapshots[since], snapshots[until]
        )


def test_lookup_scans_only_matching_buckets(session, tmp_path, capsys):
    index = KeyedTable(session, str(tmp_path), ["id"], least_buckets=8)
    docs_df = session.range(8000).selectExpr("sha2(string(id), 256) AS doc", "id")
    index.create(docs_df)
    index.upsert(docs_df.filter("id % 100 = 0").selectExpr("'new' AS doc", "id"))

    matched_df = index.lookup(
        session.sql("VALUES (300, 1), (300, 2), (NULL, 3) t(id, doc)")
    )
    assert matched_df.collect() == [("new", 300)]
    assert (
        len(set(re.findall("_bucket=[0-9]+", " ".join(matched_df.inputFiles())))) == 1
    )
    matched_df.explain()
    assert not re.search("Exchange hashpartitioning|Python", capsys.readouterr().out)
    assert index.lookup(session.range(7900, 8100)).count() == 100
    assert index.lookup(session.range(0)).collect() == []

    changes_df = compute_net_changes(index, 1, 2)
    changes_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[[0-9]+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("doc#" in columns for columns in shuffle_inputs)
    assert changes_df.count() == 80


def test_filter_pushes_down_to_all_scans_and_excludes_superseded_rows(
    session, tmp_path, capsys
):
    folder = TableFolder(session, str(tmp_path), least_buckets=4)
    folder.create(
        "birds", session.range(4000).selectExpr("id", "sha2(string(id), 256) AS doc")
    )
    index = folder.table("birds")
    assert len(list((tmp_path / "birds" / "parts").glob("*/rows/_bucket=*"))) == 4
    index.upsert(
        session.range(0, 4000, 50).selectExpr("id", "'new' AS doc", "1 AS revision")
    )

    unrevised_df = index.read(where="id <= 100 AND revision IS NULL")
    unrevised_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EvalPython" in plan and plan.count("LessThanOrEqual(id,100)") == 2
    assert sorted(row.id for row in unrevised_df.collect()) == [
        id for id in range(100) if id % 50
    ]
    assert unrevised_df.columns == index.read().columns


def test_net_changes_exclude_unchanged_rows(spark, tmp_path):
    index = KeyedTable(spark, str(tmp_path), ["id"])
    timestamp_expr = "TIMESTAMP_NTZ '2025-01-01 00:00:00.00000{}' AS change".format
    docs_df = create_docs_df(spark, {"a": "1", "b": None})
    index.create(docs_df.selectExpr("*", timestamp_expr(1)))
    index.upsert(docs_df.selectExpr(timestamp_expr(1), "string(NULL) AS row", "*"))
    index.compact()
    index.upsert(docs_df.filter("id = 'b'").selectExpr("*", timestamp_expr(2)))
    assert collect_changes(index, 1, 4) == [("b", "UPDATED", None)]
    assert collect_changes(index, 1, 4, ["doc"]) == collect_changes(index, 2, 3) == []
    with pytest.raises(FileNotFoundError, match="no version 5"):
        compute_net_changes(index, 1, 5)
    with pytest.raises(ValueError):
        compute_net_changes(index, 2, 1)


def test_cleanup_retains_bookmarked_versions(spark, tmp_path):
    index = KeyedTable(spark, str(tmp_path), ["id"], limits=BatchLimits(2))
    index.create(create_docs_df(spark, {"a": "1", "b": "1"}))
    index.versions.bookmark("portal/eu", 1)
    index.delete(create_docs_df(spark, {"a": None, "unknown": None, None: None}))
    index.compact()
    index.remove_own_superseded()
    assert index.versions.bookmarks() == {"portal/eu": [1]} and index.written_between(
        1, 3
    )
    assert collect_changes(index, 1, 3) == [("a", "DELETED", None)]

    index.versions.bookmark("portal/eu")
    assert len(index.unused_folders()) == 2
    index.remove_own_superseded()
    assert index.written_between(1, 3) is None and index.read().collect() == [
        ("b", "1")
    ]


def test_interrupted_sync_completes_before_next_sync(spark, tmp_path, monkeypatch):
    index = KeyedTable(spark, str(tmp_path / "table"), ["id"])
    mirror = SearchMirror(index, PayloadFolder(str(tmp_path)), "birds")
    with pytest.raises(FileNotFoundError):
        mirror.catch_up()
    index.create(create_docs_df(spark, {"a": "1", "b": "1"}))
    assert mirror.catch_up() == mirror.catch_up() == 1
    index.upsert(create_docs_df(spark, {"a": "2", "b": "1", "c": "2"}))

    def update_then_fail(*args, update=PayloadFolder.update):
        update(*args)
        raise OSError("made-up stop")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up stop"):
        patched.setattr(PayloadFolder, "update", update_then_fail)
        mirror.catch_up()
    index.replace(create_docs_df(spark, {"a": "1", "b": "1"}))
    index.remove_own_superseded()
    assert mirror.catch_up() == 3
    assert deliveries(spark, tmp_path / "birds") == [
        {"a": "1", "b": "1"},
        {"a": "2", "c": "2"},
        {"a": "1", "c": None},
    ]
    assert read_bulk(spark, str(tmp_path / "birds")).count() == 6
    with pytest.raises(IndexExistsError):
        SearchMirror(index, mirror.destination, "birds", follower="another").catch_up()


def test_sync_command_propagates_dataset_overwrites(spark, tmp_path, capsys):
    index = KeyedTable(spark, str(tmp_path / "table"), ["dataset", "id"], ["dataset"])
    args = ["sync", index.path, "--payloads", str(tmp_path)]
    with pytest.raises(SystemExit, match="no table"):
        main(args)
    values_sql = "VALUES {} t(dataset, id, doc)".format
    index.create(spark.sql(values_sql("(1, '11', 'x'), (1, '2', 'x'), (11, '1', 'x')")))
    main(args)
    index.upsert(spark.sql(values_sql("(1L, '2', 'x'), (1L, '3', 'y')")))
    main(args)
    assert capsys.readouterr().out.endswith("occurrence is at version 2\n")
    assert deliveries(spark, tmp_path / "occurrence") == [
        {"1:111": "x", "1:12": "x", "2:111": "x"},
        {"1:111": None, "1:13": "y"},
    ]


def test_documents_resembling_bulk_actions_round_trip(spark, tmp_path):
    docs_by_id = {
        "a": None,
        "b": '{"delete":{"_id":"a"}}',
        "c": '{"index":{}}',
        "d": None,
        "e": "",
    }
    docs_df = create_docs_df(spark, docs_by_id).toDF("doc_id", "doc")
    write_bulk(docs_df, str(tmp_path / "first"), "birds", BatchLimits(4))
    assert deliveries(spark, tmp_path) == [docs_by_id]


def test_delete_ignores_missing_document_but_fails_on_missing_index(spark):
    def make_stub_hosts(item_response: dict) -> SearchHosts:
        def transport(method, url, body):
            assert body == b'{"delete":{"_index":"birds","_id":"a"}}\n'
            return (
                200,
                json.dumps(
                    {"items": [{"delete": {"status": 404} | item_response}]}
                ).encode(),
            )

        return SearchHosts(("http://host",), transport=transport)

    update_args = (
        "birds",
        2,
        create_docs_df(spark, {"a": None}).toDF("doc_id", "doc"),
        BatchLimits(),
    )
    make_stub_hosts({"result": "not_found"}).update(*update_args)
    with pytest.raises(PythonException, match="was rejected"):
        make_stub_hosts({"error": "index_not_found_exception"}).update(*update_args)
