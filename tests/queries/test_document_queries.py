"""Test queries for JSON document creation, ID extraction, batching and storage."""

import json
from collections import Counter
from operator import itemgetter

from specimill.queries import feed, records
from specimill.terms import term_of
from tests.compare import (
    assert_same_rows,
    parametrize_queries,
    group_rows,
    is_blank,
    run_reference_sql,
    read_table_rows,
)


def get_populated_fields(row: dict, *excluded_columns: str) -> dict:
    fields = {
        k: v
        for k, v in row.items()
        if v not in (None, "") and k not in ("id", *excluded_columns)
    }
    return json.loads(json.dumps(fields, default=str))


def to_term_dict(row: dict) -> dict:
    return {
        term_of(column): str(value)
        for column, value in get_populated_fields(row, "row_no").items()
    }


def read_parsed_feed(data_dir) -> list[dict]:
    """Return feed rows in send order, with each document's ``tree``, ``status`` and ``doc_id``."""
    rows = sorted(
        read_table_rows(data_dir, "index_feed"), key=itemgetter("sent_at", "feed_key")
    )
    for row in rows:
        try:
            row["tree"] = json.loads(
                row["doc"], parse_int=str.encode, parse_constant=int
            )
            doc_id = row["tree"].get("id")
        except (TypeError, ValueError, AttributeError):
            row |= {"status": "MALFORMED", "doc_id": None}
            continue
        doc_id = doc_id.decode() if isinstance(doc_id, bytes) else doc_id
        has_valid_id = isinstance(doc_id, str) and not is_blank(doc_id)
        row |= (
            {"status": "OK", "doc_id": doc_id}
            if has_valid_id
            else {"status": "NO_ID", "doc_id": None}
        )
    return rows


def read_valid_documents(data_dir) -> list[dict]:
    return [row for row in read_parsed_feed(data_dir) if row["status"] == "OK"]


@parametrize_queries(records.keyed_verbatim_records)
def test_verbatim_records_are_keyed_by_id(outcome):
    expected = {
        row["id"]: get_populated_fields(row)
        for row in run_reference_sql(outcome.data_dir, "kept_records")
    }
    assert {row["id"]: json.loads(row["verbatim"]) for row in outcome.rows} == expected


@parametrize_queries(records.unique_ids_by_policy, also=["strained"])
def test_deduplication_policies_keep_one_intact_row(outcome):
    variants = group_rows(run_reference_sql(outcome.data_dir, "record_variants"), "id")
    row_counts = {
        id: sum(row["copies"] for row in rows) for id, rows in variants.items()
    }
    get_content = itemgetter("dataset_key", "scientific_name", "event_date")
    expected_keys = [("keep_one", id) for id in row_counts] + [
        ("drop_all", id) for id in row_counts if row_counts[id] == 1
    ]
    assert sorted(map(itemgetter("policy", "id"), outcome.rows)) == sorted(
        expected_keys
    )
    for row in outcome.rows:
        assert (row["copies"], row["variants"]) == (
            row_counts[row["id"]],
            len(variants[row["id"]]),
        )
        assert get_content(row) in map(get_content, variants[row["id"]])


@parametrize_queries(feed.with_document_id)
def test_extracts_document_ids(outcome):
    columns = ("feed_key", "status", "doc_id")
    assert_same_rows(
        outcome.rows,
        [{c: row[c] for c in columns} for row in read_parsed_feed(outcome.data_dir)],
    )


@parametrize_queries(feed.document_field_types)
def test_infers_field_types_and_flags_conflicts(outcome):
    type_names = {
        dict: "object",
        str: "string",
        bool: "boolean",
        bytes: "integer",
        float: "float",
    }

    def collect_fields(value, keys: tuple):
        if isinstance(value, list):
            return [
                field for element in value for field in collect_fields(element, keys)
            ]
        children = value.items() if isinstance(value, dict) else ()
        nested_fields = [
            field
            for key, child in children
            for field in collect_fields(child, (*keys, key))
        ]
        return nested_fields + [
            (".".join(keys), type_names.get(type(value), "null"))
        ] * bool(keys)

    field_rows = [
        {"field": field, "key": row["feed_key"]}
        for row in read_valid_documents(outcome.data_dir)
        for field in collect_fields(row["tree"], ())
    ]
    feed_keys_by_field = {
        field: [row["key"] for row in rows]
        for field, rows in group_rows(field_rows, "field").items()
    }
    type_counts = Counter(
        path for path, json_type in feed_keys_by_field if json_type != "null"
    )
    expected = [
        {
            "path": path,
            "json_type": json_type,
            "value_count": len(feed_keys),
            "documents": len(set(feed_keys)),
        }
        | {"first_feed_key": min(feed_keys), "conflict": type_counts[path] > 1}
        for (path, json_type), feed_keys in feed_keys_by_field.items()
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_queries(feed.bulk_batches)
def test_batches_are_packed_greedily(outcome):
    rows_by_feed_key = {row["feed_key"]: row for row in outcome.rows}
    documents = read_valid_documents(outcome.data_dir)
    assert len(outcome.rows) == len(documents)
    for doc_id, versions in group_rows(documents, "doc_id").items():
        rows = [rows_by_feed_key[version["feed_key"]] for version in versions]
        assert {(row["doc_id"], row["shard"]) for row in rows} == {
            (doc_id, rows[0]["shard"])
        }
        assert rows == sorted(rows, key=itemgetter("seq"))
        assert [row["doc_bytes"] for row in rows] == [
            len(version["doc"].encode()) for version in versions
        ]
    for shard_rows in group_rows(
        sorted(outcome.rows, key=itemgetter("seq")), "shard"
    ).values():
        batches = [[]]
        for seq, row in enumerate(shard_rows):
            if (
                len(batches[-1]) == 20
                or batches[-1]
                and sum(batches[-1]) + row["doc_bytes"] > 12_000
            ):
                batches.append([])
            batches[-1].append(row["doc_bytes"])
            assert (row["seq"], row["batch"]) == (seq, len(batches) - 1)


@parametrize_queries(feed.write_bulk)
def test_bulk_payloads_contain_latest_documents(outcome):
    latest_docs = {
        row["doc_id"]: row["doc"].replace("\r", " ").replace("\n", " ")
        for row in read_valid_documents(outcome.data_dir)
    }
    expected = [
        {
            "doc_id": doc_id,
            "index_name": "occurrence",
            "doc": doc,
            "doc_bytes": len(doc.encode()),
            "file_name": "",
        }
        for doc_id, doc in latest_docs.items()
    ]
    assert_same_rows([row | {"file_name": ""} for row in outcome.rows], expected)


@parametrize_queries(feed.send_to_search_hosts)
def test_documents_are_counted_but_not_delivered_without_hosts(outcome):
    assert not any(row["delivered"] for row in outcome.rows)
    assert sum(row["documents"] for row in outcome.rows) == len(
        group_rows(read_valid_documents(outcome.data_dir), "doc_id")
    )


@parametrize_queries(feed.write_index)
def test_upsert_outcomes(outcome):
    expected = []
    for doc_id, versions in group_rows(
        read_valid_documents(outcome.data_dir), "doc_id"
    ).items():
        before_cutoff = [
            version["sent_at"].isoformat() < "2025-03-15" for version in versions
        ]
        stored_row = {
            "doc_id": doc_id,
            "feed_key": versions[-1]["feed_key"],
            "doc": versions[-1]["doc"],
        }
        expected.append(
            stored_row
            | {
                "outcome": (
                    "KEPT"
                    if all(before_cutoff)
                    else "REPLACED" if any(before_cutoff) else "INSERTED"
                )
            }
        )
    assert_same_rows(outcome.rows, expected)
