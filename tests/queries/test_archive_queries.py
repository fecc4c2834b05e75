"""Test archive queries against the reference reader and the record-level reference SQL."""

from collections import Counter
from functools import cache

import pytest

from specimill.queries import archives, indexing, streams
from specimill.sources.tables import SCHEMAS
from specimill.terms import (
    CORE_COLUMNS,
    EXTENSION_COLUMNS,
    MEASUREMENT,
    MULTIMEDIA,
    term_of,
)
from tests.compare import (
    assert_same_rows,
    parametrize_queries,
    group_rows,
    is_blank,
    run_reference_sql,
    read_table_rows,
)
from tests.made_archives import read_delivery
from tests.odd_tables import write_table


@cache
def deliveries(data_dir) -> list[dict]:
    """Return deliveries in version order, each with the ``records`` that pass the ID filter."""
    parsed_archives = [
        read_delivery(row) for row in read_table_rows(data_dir, "archives")
    ]
    for archive in parsed_archives:
        core_rows_by_id = group_rows(
            (r for r in archive["rows"] if r["is_core"] and not is_blank(r["id"])), "id"
        )
        archive["records"] = {
            id: rows[0]["terms"]
            for id, rows in core_rows_by_id.items()
            if rows == rows[:1] * len(rows)
        }
    return sorted(
        parsed_archives,
        key=lambda archive: (archive["delivered_at"], archive["archive_key"]),
    )


def get_latest_valid_archives(data_dir) -> dict[int, dict]:
    return {
        archive["dataset_key"]: archive
        for archive in deliveries(data_dir)
        if archive["status"] == "OK"
    }


@pytest.fixture
def interpreted(outcome, tmp_path):
    """Return a function that runs a reference SQL query on the archives flattened into tables.

    Its result rows are keyed by ``(archive_key, id)``.
    """

    def flatten_record(
        id_column: str, archive: dict, id: str, terms: dict, columns
    ) -> dict:
        values = {column: terms.get(term_of(column)) for column in columns}
        return {
            id_column: f"{archive['archive_key']}/{id}",
            **values,
            "harvested_at": None,
        }

    parsed_archives = deliveries(outcome.data_dir)
    core_rows = [
        flatten_record("id", a, *record, CORE_COLUMNS)
        for a in parsed_archives
        for record in a["records"].items()
    ]
    write_table(
        tmp_path, "occurrences", [row | {"dataset_key": 0} for row in core_rows]
    )
    for table, row_type in {
        "multimedia": MULTIMEDIA,
        "measurements": MEASUREMENT,
    }.items():
        rows = [
            (a, r["id"], r["terms"])
            for a in parsed_archives
            for r in a["rows"]
            if r["row_type"] == row_type
        ]
        write_table(
            tmp_path,
            table,
            [
                flatten_record("coreid", *row, EXTENSION_COLUMNS[row_type])
                for row in rows
            ],
        )
    for table in SCHEMAS:
        if not (tmp_path / f"{table}.parquet").exists():
            (tmp_path / f"{table}.parquet").symlink_to(
                outcome.data_dir / f"{table}.parquet"
            )

    def run_query(query_name: str) -> dict:
        rows = {
            tuple(row.pop("id").split("/", 1)): row
            for row in run_reference_sql(tmp_path, query_name)
        }
        return {(int(key), id): row for (key, id), row in rows.items()}

    return run_query


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def count_documents(documents: dict, archive_key: int | None) -> dict:
    issues = [
        row["issues"] for (key, _), row in documents.items() if key == archive_key
    ]
    return {"documents": len(issues), "documents_with_issues": sum(map(bool, issues))}


@parametrize_queries(archives.validate_archives, also=["sf0.1"])
def test_validation_reports_status_and_row_counts(outcome):
    def build_expected_report(archive: dict) -> dict:
        core_ids = [row["id"] for row in archive["rows"] if row["is_core"]]
        extension_ids = [row["id"] for row in archive["rows"] if not row["is_core"]]
        id_counts = Counter(id for id in core_ids if not is_blank(id))
        counts = {
            "core_rows": len(core_ids),
            "extension_rows": len(extension_ids),
            "blank_id_rows": sum(map(is_blank, core_ids)),
            "repeated_ids": sum(count > 1 for count in id_counts.values()),
            "orphan_rows": sum(id not in id_counts for id in extension_ids),
        }
        packaging = "FOLDER" if archive["zip_bytes"] is None else "ZIP"
        metadata = {
            "archive_key": archive["archive_key"],
            "packaging": packaging,
            "status": archive["status"],
        }
        return metadata | (
            counts if archive["status"] == "OK" else dict.fromkeys(counts)
        )

    assert_same_rows(
        outcome.rows, list(map(build_expected_report, deliveries(outcome.data_dir)))
    )


@parametrize_queries(archives.archive_schemas)
def test_schemas_match_declared_fields(outcome):
    parsed_archives = deliveries(outcome.data_dir)
    assert_same_rows(
        outcome.rows,
        [
            select_columns(a, "archive_key") | field
            for a in parsed_archives
            for field in a["fields"]
        ],
    )


@parametrize_queries(
    archives.read_archive_dir, archives.read_archive_zip, also=["strained", "sf0.01"]
)
def test_rows_match_reference_reader(query, outcome):
    expected = [
        select_columns(archive, "archive_key")
        | row
        | {
            "terms": "\n".join(
                f"{term}={value}" for term, value in sorted(row["terms"].items())
            )
        }
        for archive in deliveries(outcome.data_dir)
        if (archive["zip_bytes"] is None) == (query is archives.read_archive_dir)
        for row in archive["rows"]
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_queries(archives.quarantine_ragged_rows, also=["strained", "sf0.1"])
def test_quarantines_ragged_rows(outcome):
    parsed_archives = deliveries(outcome.data_dir)
    expected = [
        select_columns(a, "archive_key") | row
        for a in parsed_archives
        for row in a["ragged"]
    ]
    assert expected
    assert_same_rows(outcome.rows, expected)


@parametrize_queries(archives.archive_version_diff)
def test_version_diff_reports_record_changes(outcome):
    expected, latest_by_dataset = [], {}
    for current in (
        archive for archive in deliveries(outcome.data_dir) if archive["status"] == "OK"
    ):
        previous, latest_by_dataset[current["dataset_key"]] = (
            latest_by_dataset.get(current["dataset_key"], current),
            current,
        )
        for id in previous["records"].keys() | current["records"].keys():
            before = previous["records"].get(id)
            after = current["records"].get(id)
            if before == after:
                continue
            change_type = (
                "ADDED" if before is None else "REMOVED" if after is None else "CHANGED"
            )
            changed_terms = (
                ",".join(sorted(dict(before.items() ^ after.items())))
                if change_type == "CHANGED"
                else None
            )
            expected.append(
                {
                    "archive_key": current["archive_key"],
                    "id": id,
                    "dataset_key": current["dataset_key"],
                }
                | {
                    "previous_archive_key": previous["archive_key"],
                    "change": change_type,
                    "changed_terms": changed_terms,
                }
            )
    assert_same_rows(outcome.rows, expected)


@parametrize_queries(archives.export_clean_archives)
def test_export_preserves_all_values(outcome):
    names_by_id = {
        row["id"]: row["accepted_name"]
        for row in run_reference_sql(outcome.data_dir, "interpret_taxonomy")
    }
    remarks_by_id = {
        row["id"]: row["occurrence_remarks"]
        for row in run_reference_sql(outcome.data_dir, "kept_records")
    }
    measurement_counts = Counter(
        row["coreid"] for row in read_table_rows(outcome.data_dir, "measurements")
    )
    expected = [
        select_columns(
            row,
            "country_code",
            "id",
            "basis_of_record",
            "record_day",
            "latitude",
            "longitude",
        )
        | {
            "scientific_name": names_by_id[row["id"]],
            "occurrence_remarks": remarks_by_id[row["id"]],
        }
        | {"measurement_rows": measurement_counts[row["id"]]}
        for row in run_reference_sql(outcome.data_dir, "interpreted_occurrences")
        if row["country_code"] is not None
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_queries(indexing.resume_ingest_after_stop)
def test_resumed_ingest_matches_uninterrupted_run(outcome, interpreted):
    documents = interpreted("archive_to_index_core")
    run_by_archive = {
        row["archive_key"]: row["finished_in_run"] for row in outcome.rows
    }
    expected = [
        select_columns(archive, "archive_key", "status")
        | count_documents(documents, archive["archive_key"])
        | {"finished_in_run": run_by_archive[archive["archive_key"]]}
        for archive in deliveries(outcome.data_dir)
    ]
    assert_same_rows(outcome.rows, expected)
    assert set(run_by_archive.values()) == {1, 2}


@parametrize_queries(indexing.republish_datasets, also=["strained"])
def test_republish_serves_latest_valid_version(outcome, interpreted):
    documents = interpreted("archive_to_index_core")
    expected = [
        {"dataset_key": dataset_key, "id": id, "archive_key": archive["archive_key"]}
        | {"scientific_name": terms.get("scientificName")}
        | select_columns(
            documents[archive["archive_key"], id], "date_start", "media_items", "issues"
        )
        for dataset_key, archive in get_latest_valid_archives(outcome.data_dir).items()
        for id, terms in archive["records"].items()
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_queries(streams.stream_archive_ingest)
def test_streaming_ingest_matches_batch_index(outcome, interpreted):
    documents = interpreted("archive_to_index_core")
    expected = []
    for dataset_key, versions in group_rows(
        deliveries(outcome.data_dir), "dataset_key"
    ).items():
        archive_key = (
            get_latest_valid_archives(outcome.data_dir)
            .get(dataset_key, {})
            .get("archive_key")
        )
        invalid_count = sum(version["status"] != "OK" for version in versions)
        counts = {
            "deliveries": len(versions),
            "broken_deliveries": invalid_count,
            "archive_key": archive_key,
        }
        expected.append(
            {"dataset_key": dataset_key}
            | counts
            | count_documents(documents, archive_key)
        )
    assert_same_rows(outcome.rows, expected)
