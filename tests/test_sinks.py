"""Test keyed tables, bulk payloads and search hosts, using stub transports instead of servers."""

import io
import json
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException, PythonException

from specimill.cli import _build_destination, _build_parser
from specimill.sinks import search, table
from specimill.sinks.batches import BatchCounter, BatchLimits
from specimill.sinks.bulk import read_bulk, write_bulk
from specimill.sinks.search import SearchError, SearchHosts
from specimill.sinks.table import (
    InvalidKeyError,
    IndexExistsError,
    KeyedTable,
    TableFolder,
)

SIZES = [4, 4, 4, 20, 1, 1, 1, 1]
BATCHES = [[1], [1, 1, 1], [4], [4, 4], [20]]
LIMITS = BatchLimits(max_documents=3, max_bytes=10)


@pytest.fixture
def documents(spark):
    def create_df(**docs: str):
        values = ", ".join(f"('{id}', '{doc}')" for id, doc in docs.items())
        return spark.sql(f"VALUES {values} AS t(doc_id, doc)").coalesce(1)

    return create_df


@pytest.fixture
def sized(documents):
    return documents(**{f"d{i}": "7" * size for i, size in enumerate(SIZES)})


@pytest.fixture
def index(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "index"), ["doc_id"])


def read_sorted_rows(index: KeyedTable) -> list[tuple]:
    return sorted(map(tuple, index.read().collect()))


@pytest.mark.parametrize("step", range(1, len(SIZES) + 1))
def test_batch_numbers_do_not_depend_on_chunk_boundaries(step):
    counter = BatchCounter(LIMITS)
    sizes = pa.array(SIZES)
    chunks = [sizes[start : start + step] for start in range(0, len(SIZES), step)]
    batch_numbers = [number for chunk in chunks for number in counter.numbers(chunk)]
    assert batch_numbers == [0, 0, 1, 2, 3, 3, 3, 4]


def test_create_upsert_and_replace(index, documents):
    index.create(documents(a="1", b="1"))
    with pytest.raises(IndexExistsError):
        index.create(documents(z="1"))
    for _ in range(2):
        index.upsert(documents(b="2", c="2"))
        assert read_sorted_rows(index) == [("a", "1"), ("b", "2"), ("c", "2")]
    index.replace(documents(z="3"))
    assert read_sorted_rows(index) == [("z", "3")]


def test_failed_writes_leave_table_unchanged(index, documents):
    index.create(documents(a="1"))
    with pytest.raises(InvalidKeyError):
        index.upsert(documents(a="2").union(documents(a="2")))
    with pytest.raises(InvalidKeyError):
        index.upsert(documents(a="2").selectExpr("string(NULL) AS doc_id", "doc"))
    with pytest.raises(PySparkException):
        index.replace(
            documents(a="2", b="x").selectExpr("doc_id", "string(int(doc)) AS doc")
        )
    assert read_sorted_rows(index) == [("a", "1")]


def test_ledger_deletes_rows_and_survives_compaction(index, documents):
    index.create(documents(a="1", b="1"))
    index.commit(index.stage(documents(c="5"), ledger=documents(a="5", c="5")))
    index.compact()
    assert len(index.unused_folders()) == 2
    assert read_sorted_rows(index) == [("b", "1"), ("c", "5")]
    newer_df = index.newer_than_ledger(documents(a="4", b="0", c="5", d="0"), ["doc"])
    assert sorted(row.doc_id for row in newer_df.collect()) == ["b", "d"]


def test_merges_small_changes_without_rewriting_initial_load(
    spark, index, documents, monkeypatch
):
    monkeypatch.setattr(table, "MOST_PARTS", 2)
    index.create(
        spark.range(3000).selectExpr(
            "string(id) AS doc_id", "sha2(string(id), 256) AS doc"
        )
    )
    index.upsert(documents(**{"0": "new"}))
    index.commit(
        index.stage(documents(a="new"), ledger=documents(**{"a": "", "1": ""}))
    )
    assert len(index.unused_folders()) == 2
    rows = read_sorted_rows(index)
    assert (len(rows), rows[0], rows[1][0], rows[-1]) == (
        3000,
        ("0", "new"),
        "10",
        ("a", "new"),
    )


def test_table_has_one_file_per_batch(spark, sized, tmp_path):
    TableFolder(spark, str(tmp_path)).create(
        "index", sized.withColumnRenamed("doc_id", "id"), LIMITS
    )
    docs_per_file = [
        pq.ParquetFile(path).read()["doc"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(list(map(len, docs)) for docs in docs_per_file) == BATCHES


def test_write_bulk_creates_one_payload_file_per_batch(sized, tmp_path):
    write_bulk(sized, str(tmp_path / "out"), 'an "index"', LIMITS, doc_type="record")
    payloads = [path.read_text() for path in (tmp_path / "out").rglob("part-*")]
    assert (
        sorted(list(map(len, text.splitlines()[1::2])) for text in payloads) == BATCHES
    )
    assert (
        '{"index":{"_index":"an \\"index\\"","_type":"record","_id":"d2"}}\n7777\n'
        in payloads
    )


def test_task_retry_writes_no_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost at the end of the first attempt")

    df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "string(id) AS doc_id", "'{}' AS doc"
    )
    write_bulk(
        df.mapInArrow(fail_first_attempt, df.schema), str(tmp_path / "out"), "index"
    )
    written_df = read_bulk(spark, str(tmp_path / "out"))
    assert tuple(
        written_df.selectExpr("count(*)", "count(DISTINCT doc_id)").first()
    ) == (60_000, 60_000)


def test_send_recovers_from_unreachable_host_and_throttling(sized, tmp_path):
    log_path = str(tmp_path / "received")
    errors = [{"status": 429, "_id": "d0", "error": "busy"}]

    def transport(method, url, body):
        if url.startswith("http://dead"):
            raise ConnectionRefusedError
        acks = [{"index": {"status": 201}}] * (body.count(b"\n") // 2)
        if errors:
            return (
                200,
                json.dumps({"items": [{"index": errors.pop()}, *acks[1:]]}).encode(),
            )
        with open(log_path, "ab") as log_file:
            log_file.write(body)
        return 200, json.dumps({"items": acks}).encode()

    hosts = SearchHosts(
        ("http://dead", "http://live"), transport=transport, first_pause_seconds=0
    )
    receipts = hosts.send("index", sized, LIMITS).collect()
    assert [(row.host, row.documents) for row in receipts] == [
        ("http://live", n) for n in (2, 1, 1, 3, 1)
    ]
    assert (
        list(map(len, (tmp_path / "received").read_text().splitlines()[1::2])) == SIZES
    )


def test_rejected_document_fails_the_job(sized):
    response = json.dumps(
        {"items": [{"index": {"status": 400, "_id": "d1", "error": "mapping"}}]}
    ).encode()
    with pytest.raises(PythonException, match="d1 was rejected"):
        SearchHosts(("http://host",), transport=lambda *_: (200, response)).send(
            "index", sized
        )


def test_index_creation_maps_http_responses_to_errors():
    def make_stub_hosts(status: int, body: bytes = b"") -> SearchHosts:
        return SearchHosts(
            ("http://host",), transport=lambda *_: (status, body), first_pause_seconds=0
        )

    make_stub_hosts(404).require_absent("index")
    with pytest.raises(SearchError, match="401"):
        make_stub_hosts(401).require_absent("index")
    with pytest.raises(IndexExistsError):
        make_stub_hosts(200).require_absent("index")
    with pytest.raises(IndexExistsError):
        make_stub_hosts(400, b"resource_already_exists_exception").create_index("index")
    with pytest.raises(SearchError, match="status 503"):
        make_stub_hosts(503).create_index("index")


def test_http_transport_builds_request_and_returns_error_response(monkeypatch):
    def raise_http_error(request, timeout):
        summary = (
            f"{request.method} {request.full_url} {request.get_header('Content-type')}"
        )
        raise HTTPError(
            request.full_url, 413, "too large", {}, io.BytesIO(summary.encode())
        )

    monkeypatch.setattr(search, "urlopen", raise_http_error)
    response = search.http_transport("POST", "http://host/_bulk", b"{}\n")
    assert response == (413, b"POST http://host/_bulk application/x-ndjson")


@pytest.mark.parametrize(
    "answer", [b'{"errors":true}', b'{"items":[{"index":{"status":201}}]}']
)
def test_missing_acknowledgement_fails_the_job(sized, answer):
    with pytest.raises(PythonException, match="of 8 documents"):
        SearchHosts(("http://host",), transport=lambda *_: (200, answer)).send(
            "index", sized
        )


def test_index_creation_uses_default_mapping_or_custom_definition(spark, tmp_path):
    bodies = []

    def transport(method, url, body):
        bodies.append(json.loads(body))
        return 200, b""

    SearchHosts(("http://host",), transport=transport).create_index("index")
    fields = bodies[0]["mappings"]["properties"]
    assert fields["verbatim"] == {"type": "object", "enabled": False}
    assert fields["temporal"]["properties"]["date_start"] == {"type": "date"}
    assert fields["taxon"]["properties"]["accepted_key"] == {"type": "long"}

    (tmp_path / "own.json").write_text('{"settings": {}}')
    argv = [
        "index",
        "a.zip",
        "--hosts",
        "http://host",
        "--definition",
        f"{tmp_path}/own.json",
    ]
    hosts = _build_destination(spark, _build_parser().parse_args(argv))
    assert hosts.index_definition == '{"settings": {}}'


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_read_after_upsert_does_not_shuffle(spark, tmp_path, capsys, broadcast_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.specimill.broadcastBytes", broadcast_bytes)
    index = KeyedTable(session, str(tmp_path), ["id"])
    index.create(session.range(4).selectExpr("id", "'old' AS doc"))
    index.upsert(session.range(2, 5).selectExpr("id", "'new' AS doc"))
    index.read().explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert read_sorted_rows(index) == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (4, "new"),
    ]


def test_cleanup_removes_only_own_superseded_parts(index, documents, tmp_path):
    (tmp_path / "index" / "parts" / "foreign").mkdir(parents=True)
    index.create(documents(a="1"))
    index.replace(documents(a="2"))
    staged_part = index.stage(documents(b="3"))
    index.remove_own_superseded()
    index.commit(staged_part)
    assert [path.rpartition("/")[2] for path in index.unused_folders()] == ["foreign"]
    assert read_sorted_rows(index) == [("a", "2"), ("b", "3")]
