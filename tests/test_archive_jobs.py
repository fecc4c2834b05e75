"""Test outputs, error handling and restarts of the single-archive and collection jobs."""

import json

import pytest

from specimill.cli import main
from specimill.plans.collection import CollectionIngest
from specimill.runtime.settings import PIECE_BYTES
from specimill.sinks.batches import BatchLimits
from specimill.sinks.bulk import read_bulk
from specimill.sinks.table import TableFolder
from specimill.sources.deliveries import open_deliveries
from specimill.sources.tables import SCHEMAS
from tests.made_archives import (
    DIALECTS,
    INVALID_ARCHIVE_CASES,
    build_archive_files,
    build_delivery,
    build_zip,
)

FILES = build_archive_files(
    [
        ("1", {"sex": "m", "eventDate": "2000-02"}),
        ("2", {"sex": "?"}),
        ("3", {}),
        ("3", {"sex": "f"}),
    ],
    {
        "Multimedia": [
            ("1", {"identifier": "http://m.example/a.png"}),
            ("9", {"identifier": "x"}),
        ]
    },
    DIALECTS[1],
)


def write_archive_files(archive_dir, files=FILES) -> str:
    for name, content in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(content)
    return str(archive_dir)


def test_invalid_archives_report_status_and_cannot_write_outside_staging(
    spark, tmp_path
):
    cases = [
        (corrupt(FILES), as_zip, status)
        for corrupt, status in INVALID_ARCHIVE_CASES.values()
        for as_zip in (True, False)
    ]
    rows = [
        {"archive_key": key} | build_delivery(files, as_zip)
        for key, (files, as_zip, _) in enumerate(cases)
    ]
    staging = tmp_path / "deep" / "staging"
    archives = open_deliveries(
        spark.createDataFrame(rows, SCHEMAS["archives"]), str(staging)
    )
    assert [
        row.status for row in archives.statuses().sort("archive_key").collect()
    ] == [c[2] for c in cases]
    assert not list(tmp_path.rglob("escaped.txt"))


def test_cli_produces_same_documents_from_directory_and_zip(spark, tmp_path):
    (tmp_path / "archive.bin").write_bytes(build_zip(FILES))
    tables, payloads, staging = (
        str(tmp_path / name) for name in ("tables", "payloads", "staging")
    )
    main(["index", write_archive_files(tmp_path / "archive"), "--tables", tables])
    main(
        [
            "index",
            str(tmp_path / "archive.bin"),
            "--payloads",
            payloads,
            "--staging",
            staging,
        ]
    )

    stored_docs = {
        row.id: row.doc
        for row in TableFolder(spark, tables).table("occurrence").read().collect()
    }
    assert {
        row.doc_id: row.doc
        for row in read_bulk(spark, f"{payloads}/occurrence").collect()
    } == stored_docs
    assert sorted(stored_docs) == ["1", "2"]
    document = json.loads(stored_docs["1"])
    assert list(document) == [
        "id",
        "basic",
        "temporal",
        "multimedia",
        "verbatim",
        "issues",
    ]
    assert document["basic"] == {"sex": "MALE"}
    assert document["temporal"]["date_end"] == "2000-02-29"
    assert document["verbatim"]["extensions"]["Multimedia"][0]["fallback"] == "d"
    assert json.loads(stored_docs["2"])["issues"] == ["SEX_INVALID"]
    assert not list((tmp_path / "staging").iterdir())
    with pytest.raises(SystemExit, match="already is a table"):
        main(["index", str(tmp_path / "archive"), "--tables", tables])


def test_interrupted_ingest_hides_uncommitted_data_and_skips_completed_archives(
    spark, tmp_path
):
    write_archive_files(tmp_path / "in" / "a")
    (tmp_path / "in" / "b.zip").write_bytes(b"not a zip")
    (tmp_path / "in" / "c.zip").write_bytes(build_zip(FILES))
    directories = [str(tmp_path / name) for name in ("in", "staging", "tables")]
    job = CollectionIngest(spark, *directories, "index", facets=[], archives_per_wave=2)

    def get_indexed_keys() -> list[str]:
        return sorted(row.archive_key + row.id for row in job.index.read().collect())

    staged_batches = job.staged_waves()
    job.index.commit(next(staged_batches))
    next(staged_batches)
    assert get_indexed_keys() == ["a1", "a2"]
    assert len(job.index.unused_folders()) == 1

    (tmp_path / "in" / "a" / "meta.xml").write_text(
        "would be noticed if it were read again"
    )
    job.run()
    job.run()
    assert get_indexed_keys() == ["a1", "a2", "c1", "c2"]
    assert [tuple(row) for row in job.quarantine().collect()] == [("b", "BAD_ZIP", 1)]
    assert len(list((tmp_path / "tables" / "index" / "versions").iterdir())) == 2
