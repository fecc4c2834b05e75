"""Bulk request payloads, with one action line and one source line per document.

A null ``doc`` represents a delete of its id, which has only an action line.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimill.functions.sql import with_columns, quoted
from specimill.runtime import files
from specimill.runtime.tasks import join_lines
from specimill.sinks.batches import BatchLimits, rebatch_documents
from specimill.sinks.table import IndexExistsError

_ACTION_SCHEMA = "map<string, struct<_index: string, _type: string, _id: string>>"
# Match entries sequentially, since a document may be indistinguishable from an action line.
_BULK_ENTRY_PATTERN = r'\G(\{"delete":[^\n]*+|[^\n]++\n[^\n]*+)\n'


def build_bulk_payloads(
    documents: DataFrame,
    index_name: str,
    limits: BatchLimits,
    doc_type: str | None = None,
) -> DataFrame:
    """Batch ``documents(doc_id, doc)`` into rows with a ``payload`` and a ``documents`` count.

    Batches are built within the existing partitions. Payloads omit the trailing newline.
    """
    action_metadata = F.struct(
        F.lit(index_name).alias("_index"),
        F.lit(doc_type).cast("string").alias("_type"),
        F.col("doc_id").alias("_id"),
    )
    index_action, delete_action = (
        F.to_json(
            F.struct(action_metadata.alias(op_type)), {"ignoreNullFields": "true"}
        )
        for op_type in ("index", "delete")
    )
    action = F.when(F.isnull("doc"), delete_action).otherwise(index_action)
    source_line = F.expr(r"replace(replace(doc, '\r', ' '), '\n', ' ')")
    entries = documents.select(
        F.concat_ws("\n", action, source_line).alias("lines"),
        F.octet_length("doc").alias("size"),
    )

    def build_payloads(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_documents(record_batches, limits):
            payload = join_lines(batch["lines"])
            yield pa.record_batch({"payload": payload, "documents": [len(batch)]})

    return entries.mapInArrow(build_payloads, "payload string, documents bigint")


def write_bulk(
    documents: DataFrame,
    folder: str,
    index_name: str,
    limits: BatchLimits = BatchLimits(),
    doc_type: str | None = None,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write one payload file per batch into the new folder ``<folder>/index=<index_name>``.

    Spark's commit protocol keeps the files of one attempt per task, so retries add no duplicates.
    """
    payloads = build_bulk_payloads(documents, index_name, limits, doc_type)
    # Unlike a plain write, a partitioned write creates no empty file for a task without rows.
    writer = payloads.select(
        "payload", F.lit(index_name).alias("index")
    ).write.partitionBy("index")
    writer.mode(mode).option("maxRecordsPerFile", 1).text(
        folder, compression, lineSep="\n"
    )


def read_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Read payload files into rows of ``doc_id, index_name, doc_type, doc, file_name``."""
    payloads = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    entries_sql = rf"transform(regexp_extract_all(value, {quoted(_BULK_ENTRY_PATTERN)}), entry -> split(entry, '\n'))"
    entries = payloads.selectExpr(
        f"explode({entries_sql}) AS lines", "_metadata.file_name"
    )
    metadata_sql = f"map_values(from_json(lines[0], '{_ACTION_SCHEMA}'))[0]"
    return with_columns(entries, address=metadata_sql, doc="get(lines, 1)").selectExpr(
        "address._id AS doc_id",
        "address._index AS index_name",
        "address._type AS doc_type",
        "doc",
        "file_name",
    )


@dataclass(frozen=True)
class PayloadFolder:
    """A sink that stores each index as payload files for another tool to send.

    With a ``compression`` of ``gzip``, each file is a request body for ``Content-Encoding: gzip``.
    """

    folder: str
    doc_type: str | None = None
    compression: str | None = None

    def require_absent(self, index_name: str) -> None:
        if files.exists(files.join(self.folder, index_name)):
            raise IndexExistsError(f"{self.folder} already holds '{index_name}'")

    def create(
        self, index_name: str, documents: DataFrame, limits: BatchLimits | None = None
    ) -> None:
        bulk_documents = documents.withColumnRenamed("id", "doc_id")
        folder = files.join(self.folder, index_name)
        self._write(
            bulk_documents, folder, index_name, limits or BatchLimits(), "errorifexists"
        )

    def create_index(self, index_name: str) -> None:
        self.require_absent(index_name)
        files.make_folder(files.join(self.folder, index_name))

    def update(
        self, index_name: str, version: int, documents: DataFrame, limits: BatchLimits
    ) -> None:
        """Write a version's update payloads, unless an earlier attempt already completed.

        An attempt interrupted mid-commit may leave duplicates, which are harmless when sent.
        """
        folder = self.folder_of(index_name, version)
        if not files.exists(files.join(folder, "_SUCCESS")):
            self._write(documents, folder, index_name, limits, "append")

    def folder_of(self, index_name: str, version: int) -> str:
        """Return an update's payload folder. Updates must be sent in folder name order."""
        return files.join(self.folder, index_name, f"version={version:012}")

    def _write(
        self,
        documents: DataFrame,
        folder: str,
        index_name: str,
        limits: BatchLimits,
        mode: str,
    ) -> None:
        write_bulk(
            documents, folder, index_name, limits, self.doc_type, mode, self.compression
        )
