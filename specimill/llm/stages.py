"""Stage checkpointing, so that an interrupted corpus job can resume.

Each stage writes its table to a unique path, then a small checkpoint file recording that path and
the input version. A table is committed only once its checkpoint exists, so partial output is never
read. A stage is recomputed if and only if it has no checkpoint for its current input.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from specimill.runtime import files
from specimill.runtime.workspace import scratch


@dataclass(frozen=True)
class StageCheckpoint:
    """Metadata for a completed stage: its input version (``source``), output path and row count."""

    stage: str
    source: str
    path: str
    rows: int


def get_or_compute_stage(
    spark: SparkSession,
    checkpoint_dir: str,
    stage: str,
    source_version: str,
    compute: Callable[[], DataFrame],
) -> StageCheckpoint:
    """Return a stage's checkpoint, computing its table first if the checkpoint is missing or stale.

    Partial and stale tables are not deleted; cleanup is left to the owner of ``checkpoint_dir``.
    """
    checkpoint_path = files.join(checkpoint_dir, f"{stage}.json")
    if files.exists(checkpoint_path):
        checkpoint = StageCheckpoint(**json.loads(files.read_bytes(checkpoint_path)))
        if checkpoint.source == source_version:
            return checkpoint

    output_path = files.join(checkpoint_dir, f"{stage}-{uuid.uuid4().hex}")
    with scratch(spark):
        compute().write.parquet(output_path)
    checkpoint = StageCheckpoint(
        stage, source_version, output_path, spark.read.parquet(output_path).count()
    )
    files.write_bytes(checkpoint_path, json.dumps(asdict(checkpoint)).encode())
    return checkpoint


def files_version(table: DataFrame) -> str:
    """Return a version hash of the table's file metadata, without reading any data columns.

    The hash changes when a file containing rows is added, removed or rewritten.
    """
    file_hashes = table.select("_metadata.*").selectExpr(
        "xxhash64(file_path, file_size, file_modification_time) AS file"
    )
    return (
        file_hashes.distinct().selectExpr("hex(coalesce(bit_xor(file), 0))").first()[0]
    )
