"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from specimill.functions.sql import aliased_columns
from specimill.runtime import files

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_workspaces: dict[str, files.ScratchFolder] = {}
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), required except in local mode."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    # Prefer Spark's own checkpoint subfolder because its path is a fully qualified URI.
    qualified_dir = spark.sparkContext.getCheckpointDir()
    if qualified_dir and (
        not configured_dir or configured_dir.rstrip("/") + "/" in qualified_dir
    ):
        return qualified_dir
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_work_folder(spark: SparkSession) -> str:
    if folder := _scratch_folder.get():
        return folder
    parent = get_checkpoint_folder(spark)
    if parent not in _workspaces:
        _workspaces[parent] = files.ScratchFolder(parent, "specimill")
        atexit.register(_workspaces[parent].remove)
    return _workspaces[parent].path


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch`` block or the process exits."""
    return files.join(_get_work_folder(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a temporary workspace whose intermediate data is cleaned up automatically.

    Tables materialized in the block are deleted on exit, and each step's shuffle files are deleted
    when the step finishes. Yields a variant of ``materialize`` whose tables outlive the block.
    """
    materialize_in_parent = partial(copy_context().run, materialize)
    with ExitStack() as cleanup:
        folder = cleanup.enter_context(
            files.ScratchFolder(_get_work_folder(spark), "scratch")
        )
        cleanup.callback(_scratch_folder.reset, _scratch_folder.set(folder))
        if spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
            cleanup.callback(spark.conf.unset, _SHUFFLE_CLEANUP_CONFIG_KEY)
        yield materialize_in_parent


def materialize(rows: DataFrame, label: str = "step", **options: str) -> DataFrame:
    """Write a DataFrame to Parquet in the workspace and read it back, so it is computed once.

    This truncates the lineage and gives Spark accurate size statistics. A later join broadcasts the
    table if it is small, and otherwise reshuffles both sides, which lets adaptive query execution
    split skewed keys. ``options`` are passed to Spark's Parquet writer.
    """
    path = new_work_path(rows.sparkSession, label)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute the given SQL aggregates over the result."""
    materialized = materialize(rows)
    return (
        materialized,
        materialized.select(*aliased_columns(**aggregates)).first().asDict(),
    )


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``condition`` (all rows by default)."""
    materialized, metrics = materialize_with_metrics(
        rows, matching=f"count_if({condition})"
    )
    return materialized, metrics["matching"]
