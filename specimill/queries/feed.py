"""Queries that identify, batch and store JSON documents from external producers."""

from pyspark.sql import DataFrame, SparkSession

from specimill.functions.sql import with_columns, aliased_columns
from specimill.operators import feed
from specimill.operators.identity import latest_per_key
from specimill.queries.indexing import INDEX_NAME
from specimill.queries.inputs import INITIAL_LOAD_CUTOFF, QueryInputs
from specimill.runtime.workspace import materialize_with_count
from specimill.sinks import batches, bulk
from specimill.sinks.search import SearchHosts

_SENDING_ORDER = ("sent_at", "feed_key")
_HOSTS_CONFIG_KEY = "spark.specimill.searchHosts"
_MIN_SHARDS = 64
_DOCUMENTS_PER_SHARD = 100_000


def with_document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents by status to quarantine invalid ones, and return their ids and statuses."""
    inputs = QueryInputs(spark, data_dir)
    validated = feed.with_document_id(inputs.table("index_feed"))
    return feed.write_by_status(validated, inputs.new_path("checked")).select(
        "feed_key", "status", "doc_id"
    )


def document_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the documents, with its JSON types and whether they conflict."""
    return feed.profile_field_types(QueryInputs(spark, data_dir).table("index_feed"))


def bulk_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and batch, limiting batches to 20 documents and 12,000 bytes."""
    documents, document_count = materialize_with_count(
        feed.filter_valid_documents(QueryInputs(spark, data_dir).table("index_feed"))
    )
    num_shards = max(_MIN_SHARDS, document_count // _DOCUMENTS_PER_SHARD)
    batched = batches.assign_bulk_batches(
        documents, batches.BatchLimits(20, 12_000), _SENDING_ORDER, num_shards
    )
    return batched.select("feed_key", "doc_id", "doc_bytes", "shard", "seq", "batch")


def write_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each document as bulk payload files, and read them back."""
    inputs = QueryInputs(spark, data_dir)
    payload_dir = inputs.new_path("payloads")
    bulk.write_bulk(_latest(inputs.table("index_feed")), payload_dir, INDEX_NAME)
    return bulk.read_bulk(spark, payload_dir).selectExpr(
        "doc_id",
        "index_name",
        "doc",
        "bigint(octet_length(doc)) AS doc_bytes",
        "file_name",
    )


def send_to_search_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the latest documents to ``spark.specimill.searchHosts``, or do a dry run if unset."""
    addresses = spark.conf.get(_HOSTS_CONFIG_KEY, "")
    documents = _latest(QueryInputs(spark, data_dir).table("index_feed"))
    if addresses:
        hosts = SearchHosts(tuple(addresses.split(",")))
        hosts.create_index(INDEX_NAME)
        batch_results = hosts.send(INDEX_NAME, documents)
    else:
        batch_results = SearchHosts(("",)).preview(INDEX_NAME, documents)
    return batch_results.groupBy(
        *aliased_columns(host="nullif(host, '')", delivered="host != ''")
    ).agg(
        *aliased_columns(
            batches="count(*)",
            documents="sum(documents)",
            payload_bytes="sum(payload_bytes)",
        )
    )


def write_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the initial load, upsert the later documents, and report each document's outcome."""
    inputs = QueryInputs(spark, data_dir)
    documents = inputs.table("index_feed")
    index = inputs.new_table(INDEX_NAME, "doc_id")
    initial_filter = f"sent_at < {INITIAL_LOAD_CUTOFF}"
    index.create(_latest(documents.filter(initial_filter)))
    existing_ids = index.read().selectExpr("doc_id", "true AS was_there")
    index.upsert(_latest(documents.filter(f"NOT {initial_filter}")))
    outcome_expr = f"CASE WHEN {initial_filter} THEN 'KEPT' WHEN was_there THEN 'REPLACED' ELSE 'INSERTED' END"
    result = with_columns(
        index.read().join(existing_ids, "doc_id", "left"), outcome=outcome_expr
    )
    return result.select("doc_id", "feed_key", "doc", "outcome")


def _latest(documents: DataFrame) -> DataFrame:
    return latest_per_key(
        feed.filter_valid_documents(documents), ["doc_id"], _SENDING_ORDER
    )
