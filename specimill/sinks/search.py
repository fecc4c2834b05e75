"""Send documents to search hosts that implement the Elasticsearch bulk API."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from specimill.functions.sql import aliased_columns, quoted
from specimill.operators.documents import PART_TYPES, VERBATIM
from specimill.runtime.tasks import map_rows
from specimill.runtime.workspace import materialize
from specimill.sinks.batches import BatchLimits
from specimill.sinks.bulk import build_bulk_payloads
from specimill.sinks.table import IndexExistsError

# Sends (method, url, body) and returns (status, body). Wrap ``http_transport`` to add credentials.
Transport = Callable[[str, str, bytes | None], tuple[int, bytes]]

_TIMEOUT_SECONDS = 120
# Hosts reject terms over 32,766 bytes, and a character can take up to four bytes.
_MAX_KEYWORD_LENGTH = 8191
_SUCCESS_STATUSES = (HTTPStatus.OK, HTTPStatus.CREATED)
_RETRYABLE_STATUSES = (
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
)


class SearchError(RuntimeError):
    """The hosts were unreachable, or rejected a request or a document."""


def http_transport(
    method: str, url: str, body: bytes | None, headers: dict[str, str] | None = None
) -> tuple[int, bytes]:
    content_type = (
        "application/x-ndjson" if url.endswith("/_bulk") else "application/json"
    )
    request = Request(
        url, body, {"Content-Type": content_type} | (headers or {}), method=method
    )
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, error.read()


def default_index_definition(doc_type: str | None = None) -> str:
    """Return the index mappings for this library's documents as JSON.

    The verbatim part is stored but not indexed: dynamic mapping would infer ``eventDate`` as a date
    and then reject the first record with a free-text value. For the same reason, date detection is
    disabled for custom facets.
    """

    def to_mapping(data_type: DataType) -> dict:
        if isinstance(data_type, ArrayType):
            return to_mapping(data_type.elementType)
        if isinstance(data_type, StructType):
            return {
                "properties": {
                    field.name: to_mapping(field.dataType) for field in data_type
                }
            }
        if data_type.typeName() == "string":
            return {"type": "keyword", "ignore_above": _MAX_KEYWORD_LENGTH}
        return {"type": data_type.typeName()}

    field_types = {"id": "string"} | {
        name: ddl for name, ddl in PART_TYPES.items() if name != VERBATIM
    }
    fields = {
        name: to_mapping(DataType.fromDDL(ddl)) for name, ddl in field_types.items()
    }
    fields[VERBATIM] = {"type": "object", "enabled": False}
    mappings = {"date_detection": False, "properties": fields}
    return json.dumps({"mappings": {doc_type: mappings} if doc_type else mappings})


@dataclass(frozen=True)
class SearchHosts:
    """A sink that sends requests to a list of base URLs, round-robin with failover.

    ``index_definition`` is the JSON used to create indexes, or ``None`` for the default mappings.
    """

    hosts: tuple[str, ...]
    doc_type: str | None = None
    index_definition: str | None = None
    transport: Transport = http_transport
    attempts: int = 6
    first_pause_seconds: float = 0.5

    def __post_init__(self) -> None:
        if not self.hosts:
            raise ValueError("at least one search host is needed")

    def require_absent(self, index_name: str) -> None:
        _, status, _ = self._client.request("HEAD", quote(index_name, safe=""), None)
        if status == HTTPStatus.OK:
            raise IndexExistsError(f"the index '{index_name}' already exists")
        if status != HTTPStatus.NOT_FOUND:
            raise SearchError(
                f"asking for the index '{index_name}' was refused with {status}"
            )

    def create_index(self, index_name: str) -> None:
        """Create an empty index with the settings and mappings of ``index_definition``."""
        definition = self.index_definition or default_index_definition(self.doc_type)
        index_path = quote(index_name, safe="")
        _, status, response = self._client.request(
            "PUT", index_path, definition.encode()
        )
        if b"already_exists" in response:
            raise IndexExistsError(f"the index '{index_name}' already exists")
        if status != HTTPStatus.OK:
            raise SearchError(
                f"the index '{index_name}' was refused with {status}: {response!r}"
            )

    def send(
        self, index_name: str, documents: DataFrame, limits: BatchLimits = BatchLimits()
    ) -> DataFrame:
        """Send ``documents(doc_id, doc)`` from the executors and return one receipt per batch.

        Every document has an explicit id, so resending a batch is idempotent. A rejected or
        unacknowledged document fails the job. A null ``doc`` deletes its id from the index, if
        present.
        """
        client = self._client

        def send_batches(batches: Iterator[dict]) -> Iterator[dict]:
            for host_offset, batch in enumerate(
                batches, TaskContext.get().partitionId()
            ):
                payload = (batch["payload"] + "\n").encode()
                host = client.deliver(payload, batch["documents"], host_offset)
                yield {
                    "host": host,
                    "documents": batch["documents"],
                    "payload_bytes": len(payload),
                }

        payloads = build_bulk_payloads(documents, index_name, limits, self.doc_type)
        receipts = map_rows(
            payloads,
            send_batches,
            "host string, documents bigint, payload_bytes bigint",
        )
        return materialize(receipts, "receipts")

    def preview(
        self, index_name: str, documents: DataFrame, limits: BatchLimits = BatchLimits()
    ) -> DataFrame:
        """Return the receipts ``send`` would produce with all hosts up, without contacting any."""
        row_number_sql = f"(monotonically_increasing_id() & {(1 << 33) - 1})"
        host_index_sql = (
            f"int((spark_partition_id() + {row_number_sql}) % {len(self.hosts)})"
        )
        return build_bulk_payloads(documents, index_name, limits, self.doc_type).select(
            *aliased_columns(
                host=f"array({', '.join(map(quoted, self.hosts))})[{host_index_sql}]",
                documents="documents",
                payload_bytes="octet_length(payload) + 1L",
            )
        )

    def create(
        self, index_name: str, documents: DataFrame, limits: BatchLimits | None = None
    ) -> None:
        self.create_index(index_name)
        self.send(
            index_name,
            documents.withColumnRenamed("id", "doc_id"),
            limits or BatchLimits(),
        )

    def update(
        self, index_name: str, version: int, documents: DataFrame, limits: BatchLimits
    ) -> None:
        """Send a version's changes. Hosts apply them immediately, so ``version`` is unused."""
        self.send(index_name, documents, limits)

    @property
    def _client(self) -> "_Client":
        return _Client(
            self.hosts, self.transport, self.attempts, self.first_pause_seconds
        )


def _is_successful(outcome: dict) -> bool:
    """Check a bulk item. A resent delete that finds nothing succeeds; a missing index fails."""
    return (
        outcome.get("status") in _SUCCESS_STATUSES
        or outcome.get("result") == "not_found"
    )


@dataclass(frozen=True)
class _Client:
    """An HTTP client with retries, which is serialized and sent to the executors."""

    hosts: tuple[str, ...]
    transport: Transport
    attempts: int
    first_pause_seconds: float

    def deliver(self, payload: bytes, documents: int, turn: int) -> str:
        for _ in self._tries():
            host, status, response = self.request("POST", "_bulk", payload, turn)
            if status != HTTPStatus.OK:
                raise SearchError(f"{host} refused a batch with {status}: {response!r}")
            items = json.loads(response).get("items", [])
            outcomes = [item.get("index") or item.get("delete", {}) for item in items]
            failures = [outcome for outcome in outcomes if not _is_successful(outcome)]
            for outcome in failures:
                if outcome.get("status") not in _RETRYABLE_STATUSES:
                    raise SearchError(
                        f"document {outcome.get('_id')} was rejected: {outcome}"
                    )
            if len(outcomes) != documents:
                raise SearchError(
                    f"{host} acknowledged {len(outcomes)} of {documents} documents"
                )
            if not failures:
                return host
        raise SearchError(f"the hosts stayed too busy for {len(failures)} documents")

    def request(
        self, method: str, path: str, body: bytes | None, turn: int = 0
    ) -> tuple[str, int, bytes]:
        for attempt in self._tries():
            host = self.hosts[(turn + attempt) % len(self.hosts)]
            try:
                status, response = self.transport(
                    method, f"{host.rstrip('/')}/{path}", body
                )
            except (OSError, HTTPException) as error:
                last_error = repr(error)
                continue
            if status not in _RETRYABLE_STATUSES:
                return host, status, response
            last_error = f"status {status}"
        raise SearchError(
            f"no search host answered {method} /{path}; last was {last_error}"
        )

    def _tries(self) -> Iterator[int]:
        """Yield attempt numbers, at least one per host, with exponential backoff between them."""
        for attempt in range(max(self.attempts, len(self.hosts))):
            if attempt:
                time.sleep(
                    self.first_pause_seconds * 2 ** min(attempt - 1, self.attempts)
                )
            yield attempt
