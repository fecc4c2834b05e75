"""Extract ids and profile field types in JSON documents from external producers.

Documents are parsed with Python's JSON parser in Arrow batches. Unlike a search index, Spark's
parser accepts single quotes and trailing text, keeps the first duplicate key and reformats numbers.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns, aliased_columns, with_output_columns
from specimill.functions.text import is_filled
from specimill.runtime.tasks import chunks, map_rows, map_values
from specimill.runtime.workspace import materialize_with_count

_DOCUMENTS_PER_COUNT_BATCH = 20_000
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


class InvalidDocumentError(ValueError):
    """A document is malformed or has no id."""


class _JsonInteger(str):
    """A JSON integer, stored as its original text."""


_JSON_TYPES = {
    dict: "object",
    str: "string",
    bool: "boolean",
    type(None): "null",
    _JsonInteger: "integer",
    float: "float",
}


def with_document_id(
    documents: DataFrame, id_field: str = "id", strict: bool = False
) -> DataFrame:
    """Add ``status`` and ``doc_id``, the top-level ``id_field`` of each ``doc`` as a string.

    The status is MALFORMED if the document is not exactly one JSON object, NO_ID if the id is not
    a non-blank string or an integer, and OK otherwise. With ``strict``, any status other than OK
    raises ``InvalidDocumentError``.
    """
    extracted_id = map_values(
        "doc",
        lambda docs: (
            _extract_document_id(doc, id_field) for doc in _parse_json_objects(docs)
        ),
        "string",
    )
    status = f"if(_id IS NULL, 'MALFORMED', if({is_filled('_id')}, 'OK', 'NO_ID'))"
    rows = with_columns(documents.withColumn("_id", extracted_id), status=status)
    rows = with_output_columns(
        documents, rows, status="status", doc_id="if(status = 'OK', _id, NULL)"
    )
    if strict:
        rows, invalid_count = materialize_with_count(rows, "status != 'OK'")
        if invalid_count:
            raise InvalidDocumentError(
                f"{invalid_count} documents are malformed or have no id"
            )
    return rows


def filter_valid_documents(documents: DataFrame, id_field: str = "id") -> DataFrame:
    """Keep well-formed documents that have an id, and add their ``doc_id``."""
    return with_document_id(documents, id_field).filter("status = 'OK'").drop("status")


def write_by_status(documents: DataFrame, path: str) -> DataFrame:
    """Write ``with_document_id`` output as Parquet partitioned by status, and read it back.

    The ``status=OK`` partition is ready for indexing; the others hold quarantined documents.
    """
    documents.write.partitionBy("status").parquet(path)
    return documents.sparkSession.read.schema(documents.schema).parquet(path)


def profile_field_types(feed: DataFrame, id_field: str = "id") -> DataFrame:
    """Profile field paths and JSON types in the ``feed(feed_key, doc)`` documents with a valid id.

    Array elements are counted under the array's path. ``conflict`` flags paths with more than one
    non-null type, which a search index would reject.
    """
    schema = "path string, json_type string, value_count bigint, documents bigint, first_key bigint"
    partial_counts = map_rows(
        feed.select("feed_key", "doc"),
        lambda rows: _count_field_types(rows, id_field),
        schema,
    )
    type_counts = partial_counts.groupBy("path", "json_type").agg(
        *aliased_columns(
            value_count="sum(value_count)",
            documents="sum(documents)",
            first_feed_key="min(first_key)",
        )
    )
    return with_columns(
        type_counts,
        conflict="sum(int(json_type != 'null')) OVER (PARTITION BY path) > 1",
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json_objects(texts: Iterator[str | None]) -> Iterator[dict | None]:
    decoder = json.JSONDecoder(
        parse_int=_JsonInteger, parse_constant=_reject_json_constant
    )

    def decode(text: str):
        try:
            return decoder.decode(text)
        except RecursionError:
            return _decode_without_recursion(text, decoder)

    for text in texts:
        try:
            value = decode(text or "")
        except ValueError:
            value = None
        yield value if isinstance(value, dict) else None


def _decode_without_recursion(text: str, decoder: json.JSONDecoder):
    """Decode deeply nested JSON with an explicit stack, delegating scalars to ``decoder``."""
    pos = 0

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += len(token) * matched
        return matched

    def parse_scalar():
        nonlocal pos
        if consume("{") or consume("["):
            raise ValueError("a key must be a string")
        value, pos = decoder.raw_decode(text, pos)
        return value

    root = []
    stack = [root]
    while not root or len(stack) > 1:
        parent = stack[-1]
        in_object = isinstance(parent, dict)
        if parent is not root and consume("}" if in_object else "]"):
            stack.pop()
            continue
        if parent and not consume(","):
            raise ValueError("a comma is missing")
        key = parse_scalar() if in_object else None
        if in_object and (type(key) is not str or not consume(":")):
            raise ValueError("a member needs a string and a colon")
        value = {} if consume("{") else [] if consume("[") else parse_scalar()
        if in_object:
            parent[key] = value
        else:
            parent.append(value)
        if isinstance(value, dict | list):
            stack.append(value)
    if not _WHITESPACE_PATTERN.fullmatch(text, pos):
        raise ValueError("text follows the value")
    return root[0]


def _extract_document_id(document: dict | None, id_field: str) -> str | None:
    """Return the id, None for a malformed document, or "" if the id is absent or the wrong type."""
    if document is None:
        return None
    value = document.get(id_field)
    return _sanitize_surrogates(value) if isinstance(value, str) else ""


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    if text.isascii():
        return text
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _extract_field_types(document: dict) -> list[tuple[str, str]]:
    field_types, stack = [], list(document.items())
    while stack:
        path, value = stack.pop()
        value_type = type(value)
        if value_type is list:
            stack += [(path, element) for element in value]
            continue
        field_types.append((path, _JSON_TYPES[value_type]))
        if value_type is dict:
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
    return field_types


def _count_field_types(rows: Iterator[dict], id_field: str) -> Iterator[dict]:
    """Yield counts per field path and type, pre-aggregated in batches within each task."""
    for batch in chunks(rows, _DOCUMENTS_PER_COUNT_BATCH):
        batch.sort(key=lambda row: row["feed_key"], reverse=True)
        value_counts = Counter()
        document_counts = Counter()
        first_feed_keys = {}
        for row, document in zip(
            batch, _parse_json_objects(row["doc"] for row in batch)
        ):
            if (_extract_document_id(document, id_field) or "").strip(" \t\r\n"):
                fields = _extract_field_types(document)
                feed_key_by_field = dict.fromkeys(fields, row["feed_key"])
                value_counts.update(fields)
                document_counts.update(feed_key_by_field.keys())
                first_feed_keys |= feed_key_by_field
        for field, count in value_counts.items():
            yield {
                "path": _sanitize_surrogates(field[0]),
                "json_type": field[1],
                "value_count": count,
                "documents": document_counts[field],
                "first_key": first_feed_keys[field],
            }
