"""Ingest archives delivered as table rows, with a zip or a folder's files stored as binary data."""

import io
from collections.abc import Collection
from dataclasses import replace
from pathlib import PurePosixPath
from zipfile import ZipFile, ZipInfo

from pyspark.sql import DataFrame

from specimill.functions.sql import with_columns
from specimill.runtime import files
from specimill.runtime.sizing import repartition_evenly
from specimill.runtime.tasks import SMALL_BATCH_ROWS, map_values
from specimill.sources.archives import Archives, open_archives

_MAX_FILENAME_BYTES = 255


def land_deliveries(deliveries: DataFrame, landing_dir: str) -> DataFrame:
    """Write each delivery to ``landing_dir``, named by ``archive_key``, and add a ``path`` column.

    Tasks write the files when the returned DataFrame is evaluated. The writes are idempotent.
    """
    if (
        deliveries.rdd.getNumPartitions()
        < deliveries.sparkSession.sparkContext.defaultParallelism
    ):
        deliveries = repartition_evenly(deliveries)
    payload_columns = ("zip_bytes", "folder_files")
    path = map_values(
        f"struct(bigint(archive_key) AS archive_key, {', '.join(payload_columns)})",
        lambda records: (
            _land_delivery(landing_dir, **delivery) for delivery in records
        ),
        "string",
        SMALL_BATCH_ROWS,
    )
    return deliveries.withColumn("path", path).drop(*payload_columns)


def open_deliveries(deliveries: DataFrame, staging_path: str) -> Archives:
    """Write deliveries under ``staging_path`` and open them as archives."""
    labelled_df = with_columns(
        deliveries, delivered_as="if(zip_bytes IS NULL, 'FOLDER', 'ZIP')"
    )
    landed_df = land_deliveries(labelled_df, files.join(staging_path, "landed"))
    archives = open_archives(landed_df, files.join(staging_path, "unpacked"))
    catalog = with_columns(archives.catalog, packaging="delivered_as").drop(
        "delivered_as"
    )
    return replace(archives, catalog=catalog)


def _land_delivery(
    landing_dir: str,
    archive_key: int,
    zip_bytes: bytes | None,
    folder_files: list[dict] | None,
) -> str:
    path = files.join(landing_dir, str(archive_key))
    if zip_bytes is None:
        contents = {
            file["file_name"]: file["file_bytes"] or b""
            for file in folder_files or []
            if file and file["file_name"]
        }
        if contents and _are_valid_file_paths(contents):
            for name, content in contents.items():
                files.write_bytes(files.join(path, name), content)
            return path
        # Fall back to a zip so that invalid or unsafe file names still reach validation.
        zip_bytes = _build_zip(contents)
    files.write_bytes(f"{path}.zip", zip_bytes)
    return f"{path}.zip"


def _are_valid_file_paths(names: Collection[str]) -> bool:
    parent_dirs = {
        str(parent) for name in names for parent in PurePosixPath(name).parents
    }
    return not any(
        name in parent_dirs
        or "\0" in name
        or len(name.encode()) > _MAX_FILENAME_BYTES
        or {"", ".", ".."} & set(name.split("/"))
        for name in names
    )


def _build_zip(contents: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, content in contents.items():
            archive.writestr(ZipInfo(name.replace("\0", "\ufffd")), content)
    return buffer.getvalue()
